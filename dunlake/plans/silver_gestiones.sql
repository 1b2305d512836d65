SELECT * FROM silver_gestiones
