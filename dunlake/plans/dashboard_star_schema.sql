WITH facts AS (
    SELECT 'deuda' AS fact_table, customer_id, product_id, fecha_vencimiento AS day, exact FROM debt_rows
    UNION ALL SELECT 'pagos', p.customer_id, product_id, fecha_pago, exact
    FROM payment_rows p LEFT JOIN debts USING (debt_id)
    UNION ALL SELECT 'promesas_pago', p.customer_id, product_id, fecha_promesa, exact
    FROM promise_rows p LEFT JOIN debts USING (debt_id)
    UNION ALL SELECT 'gestiones_cobranza', customer_id, NULL, fecha_gestion, NULL FROM silver_gestiones
)
SELECT fact_table,
       CASE WHEN day IN (SELECT parsed FROM dim_calendario JOIN date_readings ON raw_text = fecha)
            THEN date_trunc('month', day)::DATE END AS month_start,
       categoria, known IS NOT NULL AS known_customer, count(*) AS num_rows,
       greatest(count(DISTINCT known), 1) AS num_clientes, coalesce(sum(exact), 0)::DOUBLE AS amount
FROM facts
LEFT JOIN (SELECT product_id, min(categoria) AS categoria FROM silver_productos GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT DISTINCT customer_id AS known FROM silver_clientes) ON known = customer_id
GROUP BY 1, 2, 3, 4
