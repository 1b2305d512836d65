SELECT *
FROM (
    SELECT 'clientes',
           concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL)),
           customer_id, customer_id, NULL, fecha_registro
    FROM clientes
    UNION ALL
    SELECT 'deuda',
           concat_ws(',', if(debt_id IS NULL, 'debt_id', NULL), if(customer_id IS NULL, 'customer_id', NULL)),
           debt_id, customer_id, monto_deuda, fecha_vencimiento
    FROM deuda
    UNION ALL
    SELECT 'pagos',
           concat_ws(',', if(payment_id IS NULL, 'payment_id', NULL), if(customer_id IS NULL, 'customer_id', NULL)),
           payment_id, customer_id, monto_pago, fecha_pago
    FROM pagos
    UNION ALL
    SELECT 'gestiones_cobranza',
           concat_ws(',', if(gestion_id IS NULL, 'gestion_id', NULL), if(customer_id IS NULL, 'customer_id', NULL)),
           gestion_id, customer_id, NULL, fecha_gestion
    FROM gestiones_cobranza
    UNION ALL
    SELECT 'productos',
           concat_ws(',', if(product_id IS NULL, 'product_id', NULL)),
           product_id, NULL, NULL, NULL
    FROM productos
    UNION ALL
    SELECT 'promesas_pago',
           concat_ws(',', if(promesa_id IS NULL, 'promesa_id', NULL), if(customer_id IS NULL, 'customer_id', NULL)),
           promesa_id, customer_id, monto_prometido, fecha_promesa
    FROM promesas_pago
) raw_rows(table_name, missing_keys, record_id, customer_id, amount, raw_date)
WHERE missing_keys <> ''
