SELECT *, null_rows > 0 AS warned
FROM (
    SELECT 'clientes', 'customer_id', count(*), 6, count(*) - count(customer_id) FROM clientes
    UNION ALL SELECT 'deuda', 'debt_id', count(*), 6, count(*) - count(debt_id) FROM deuda
    UNION ALL SELECT 'deuda', 'customer_id', count(*), 6, count(*) - count(customer_id) FROM deuda
    UNION ALL SELECT 'pagos', 'payment_id', count(*), 5, count(*) - count(payment_id) FROM pagos
    UNION ALL SELECT 'pagos', 'customer_id', count(*), 5, count(*) - count(customer_id) FROM pagos
    UNION ALL SELECT 'gestiones_cobranza', 'gestion_id', count(*), 5, count(*) - count(gestion_id)
              FROM gestiones_cobranza
    UNION ALL SELECT 'gestiones_cobranza', 'customer_id', count(*), 5, count(*) - count(customer_id)
              FROM gestiones_cobranza
    UNION ALL SELECT 'productos', 'product_id', count(*), 3, count(*) - count(product_id) FROM productos
    UNION ALL SELECT 'promesas_pago', 'promesa_id', count(*), 5, count(*) - count(promesa_id) FROM promesas_pago
    UNION ALL SELECT 'promesas_pago', 'customer_id', count(*), 5, count(*) - count(customer_id) FROM promesas_pago
) audit(table_name, key_column, num_rows, num_columns, null_rows)
