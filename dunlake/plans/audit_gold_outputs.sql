SELECT 'kpi_cliente' AS table_name, count(*) AS num_rows FROM silver_clientes
UNION ALL
SELECT 'kpi_deuda_categoria', count(*)
FROM (SELECT DISTINCT categoria FROM silver_deuda LEFT JOIN silver_productos USING (product_id))
