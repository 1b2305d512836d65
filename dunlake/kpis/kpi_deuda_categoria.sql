SELECT categoria, sum(monto_deuda) AS total_deuda_categoria, count(DISTINCT debt_id) AS num_deudas_categoria
FROM silver_deuda LEFT JOIN silver_productos USING (product_id)
GROUP BY categoria
