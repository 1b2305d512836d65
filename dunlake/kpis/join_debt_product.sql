SELECT product_id, debt_id, customer_id, monto_deuda, fecha_vencimiento, estado, producto, categoria
FROM silver_deuda LEFT JOIN silver_productos USING (product_id)
