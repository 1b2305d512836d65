WITH declared(ruta, names) AS (
    VALUES ('bronze/clientes.csv', ['customer_id', 'dni', 'nombre', 'telefono', 'direccion', 'fecha_registro']),
           ('bronze/deuda.csv', ['debt_id', 'customer_id', 'product_id', 'monto_deuda', 'fecha_vencimiento', 'estado']),
           ('bronze/pagos.csv', ['payment_id', 'debt_id', 'customer_id', 'monto_pago', 'fecha_pago']),
           ('bronze/gestiones_cobranza.csv', ['gestion_id', 'customer_id', 'resultado', 'canal', 'fecha_gestion']),
           ('bronze/productos.csv', ['product_id', 'producto', 'categoria']),
           ('bronze/promesas_pago.csv', ['promesa_id', 'customer_id', 'debt_id', 'monto_prometido', 'fecha_promesa'])
),
bound AS (
    SELECT linea_id, ruta, linea, cells, names, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM csv_records JOIN declared USING (ruta)
),
judged AS (
    SELECT *, coalesce(cells[place], '') AS cell,
           CASE WHEN suffix(name, '_id')
                    THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
                WHEN prefix(name, 'monto_')
                    THEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|Inf|-Inf')
                ELSE true END AS readable
    FROM bound
)
SELECT linea_id, ruta, linea, len(cells)::INT AS num_cells,
       CASE WHEN len(cells) < len(names) THEN 'short' WHEN len(cells) > len(names) THEN 'long' ELSE 'ok' END AS shape,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (cell <> '' AND NOT readable), '') AS bad_columns,
       bool_and(readable) FILTER (place = 1 OR name = 'customer_id') AS reaches_silver
FROM judged
GROUP BY linea_id, ruta, linea, cells, names
HAVING shape <> 'ok' OR bad_columns <> ''
