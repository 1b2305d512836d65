SELECT * FROM silver_deuda
