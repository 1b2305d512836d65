WITH names(table_name, column_name) AS (
    SELECT 'clientes', unnest(['customer_id', 'dni', 'nombre', 'telefono', 'direccion', 'fecha_registro'])
    UNION ALL SELECT 'deuda',
        unnest(['debt_id', 'customer_id', 'product_id', 'monto_deuda', 'fecha_vencimiento', 'estado'])
    UNION ALL SELECT 'pagos', unnest(['payment_id', 'debt_id', 'customer_id', 'monto_pago', 'fecha_pago'])
    UNION ALL SELECT 'gestiones_cobranza', unnest(['gestion_id', 'customer_id', 'resultado', 'canal', 'fecha_gestion'])
    UNION ALL SELECT 'productos', unnest(['product_id', 'producto', 'categoria'])
    UNION ALL SELECT 'promesas_pago',
        unnest(['promesa_id', 'customer_id', 'debt_id', 'monto_prometido', 'fecha_promesa'])
),
cells(table_name, column_name, cell) AS (
    SELECT 'clientes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_clientes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deuda', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_deuda)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pagos', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_pagos)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gestiones_cobranza', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_gestiones)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'productos', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_productos)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'promesas_pago', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_promesas)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name,
           CASE WHEN column_name LIKE 'monto%' AND cell = '-0.0' THEN '0.0' ELSE cell END AS value,
           count(*) AS copies
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS num_rows,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows, count(value) AS distinct_values,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM names LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
