WITH links(table_name, column_name, parent_table) AS (
    VALUES ('deuda', 'customer_id', 'clientes'), ('pagos', 'customer_id', 'clientes'),
           ('gestiones_cobranza', 'customer_id', 'clientes'), ('promesas_pago', 'customer_id', 'clientes'),
           ('pagos', 'debt_id', 'deuda'), ('promesas_pago', 'debt_id', 'deuda'), ('deuda', 'product_id', 'productos')
),
parents(column_name, id, owner) AS (
    SELECT 'customer_id', customer_id, NULL FROM silver_clientes
    UNION ALL SELECT 'debt_id', debt_id, customer_id FROM silver_deuda
    UNION ALL SELECT 'product_id', product_id, NULL FROM silver_productos
),
uses(table_name, column_name, id, owner) AS (
    SELECT 'deuda', 'customer_id', customer_id, customer_id FROM silver_deuda
    UNION ALL SELECT 'pagos', 'customer_id', customer_id, customer_id FROM silver_pagos
    UNION ALL SELECT 'gestiones_cobranza', 'customer_id', customer_id, customer_id FROM silver_gestiones
    UNION ALL SELECT 'promesas_pago', 'customer_id', customer_id, customer_id FROM silver_promesas
    UNION ALL SELECT 'pagos', 'debt_id', debt_id, customer_id FROM silver_pagos
    UNION ALL SELECT 'promesas_pago', 'debt_id', debt_id, customer_id FROM silver_promesas
    UNION ALL SELECT 'deuda', 'product_id', product_id, customer_id FROM silver_deuda
),
checked AS (
    SELECT *,
           EXISTS (FROM parents p WHERE p.column_name = u.column_name AND p.id = u.id) AS known,
           EXISTS (FROM parents p WHERE p.column_name = u.column_name AND p.id = u.id AND p.owner = u.owner) AS own
    FROM uses u
)
SELECT table_name, column_name, parent_table, count(owner) AS num_rows, count(owner) - count(id) AS null_rows,
       count(id) FILTER (NOT known) AS orphan_rows, count(DISTINCT id) FILTER (NOT known) AS orphan_ids,
       CASE WHEN column_name = 'debt_id' THEN count(*) FILTER (known AND NOT own) END AS other_customer_rows
FROM links LEFT JOIN checked USING (table_name, column_name)
GROUP BY table_name, column_name, parent_table
