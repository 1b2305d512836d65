SELECT * FROM silver_promesas
