WITH aged AS (
    SELECT categoria, customer_id, DATE '2025-12-31' - due AS overdue,
           owed - (SELECT coalesce(sum(exact), 0) FROM payment_rows p
                   WHERE p.debt_id = debts.debt_id AND fecha_pago <= DATE '2025-12-31') AS balance
    FROM debts
)
SELECT categoria,
       CASE WHEN overdue IS NULL THEN 'undated' WHEN overdue <= 0 THEN 'not_due' WHEN overdue <= 30 THEN '1-30'
            WHEN overdue <= 60 THEN '31-60' WHEN overdue <= 90 THEN '61-90' WHEN overdue <= 180 THEN '91-180'
            ELSE '181+' END AS bucket,
       count(*) AS num_deudas, count(DISTINCT customer_id) AS num_clientes, sum(balance)::DOUBLE AS saldo,
       sum(balance)::DOUBLE / (sum(sum(balance)) OVER (PARTITION BY categoria))::DOUBLE AS share_of_category
FROM aged
WHERE balance > 0
GROUP BY categoria, bucket
