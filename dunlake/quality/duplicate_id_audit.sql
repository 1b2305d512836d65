WITH versions(table_name, record_id, exact, copies) AS (
    SELECT 'clientes', customer_id, NULL, copies
    FROM (SELECT *, count(*) AS copies FROM silver_clientes GROUP BY ALL)
    UNION ALL
    SELECT 'deuda', debt_id, exact, copies
    FROM (SELECT *, count(*) AS copies FROM debt_rows GROUP BY ALL)
    UNION ALL
    SELECT 'pagos', payment_id, exact, copies
    FROM (SELECT *, count(*) AS copies FROM payment_rows GROUP BY ALL)
    UNION ALL
    SELECT 'gestiones_cobranza', gestion_id, NULL, copies
    FROM (SELECT *, count(*) AS copies FROM silver_gestiones GROUP BY ALL)
    UNION ALL
    SELECT 'productos', product_id, NULL, copies
    FROM (SELECT *, count(*) AS copies FROM silver_productos GROUP BY ALL)
    UNION ALL
    SELECT 'promesas_pago', promesa_id, exact, copies
    FROM (SELECT *, count(*) AS copies FROM promise_rows GROUP BY ALL)
)
SELECT table_name, record_id, sum(copies)::BIGINT AS num_rows, count(*) AS num_versions, count(*) > 1 AS conflicting,
       (sum(exact * copies) - max(exact))::DOUBLE AS excess_amount
FROM versions
GROUP BY table_name, record_id
HAVING sum(copies) > 1
