WITH declared(ruta, names) AS (
    VALUES ('bronze/clientes.csv', ['customer_id', 'dni', 'nombre', 'telefono', 'direccion', 'fecha_registro']),
           ('bronze/deuda.csv', ['debt_id', 'customer_id', 'product_id', 'monto_deuda', 'fecha_vencimiento', 'estado']),
           ('bronze/pagos.csv', ['payment_id', 'debt_id', 'customer_id', 'monto_pago', 'fecha_pago']),
           ('bronze/gestiones_cobranza.csv', ['gestion_id', 'customer_id', 'resultado', 'canal', 'fecha_gestion']),
           ('bronze/productos.csv', ['product_id', 'producto', 'categoria']),
           ('bronze/promesas_pago.csv', ['promesa_id', 'customer_id', 'debt_id', 'monto_prometido', 'fecha_promesa'])
)
SELECT ruta, column_index, raw_name, lower(regexp_replace(raw_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS lower_name,
       replace(lower_name, ' ', '_') AS snake_name, names[column_index] AS declared_name,
       CASE WHEN names IS NOT NULL THEN coalesce(snake_name = declared_name, false) END AS as_declared
FROM csv_headers LEFT JOIN declared USING (ruta)
WHERE ruta LIKE '%.csv'
