WITH owed AS (
    SELECT customer_id, debt_id, sum(exact) AS amount,
           sum(sum(exact)) OVER (PARTITION BY customer_id ORDER BY min(fecha_vencimiento) NULLS LAST, debt_id) AS upto
    FROM debt_rows GROUP BY customer_id, debt_id HAVING sum(exact) > 0
),
paid AS (
    SELECT customer_id, payment_id, sum(exact) AS amount,
           sum(sum(exact)) OVER (PARTITION BY customer_id ORDER BY min(fecha_pago) NULLS LAST, payment_id) AS upto
    FROM payment_rows GROUP BY customer_id, payment_id HAVING sum(exact) > 0
),
shares AS (
    SELECT customer_id, payment_id, debt_id,
           least(p.upto, d.upto) - greatest(p.upto - p.amount, d.upto - d.amount) AS share
    FROM paid p JOIN owed d USING (customer_id)
    UNION ALL
    SELECT customer_id, payment_id, NULL,
           least(amount, upto - (SELECT coalesce(sum(d.amount), 0) FROM owed d WHERE d.customer_id = p.customer_id))
    FROM paid p
)
SELECT customer_id, payment_id, debt_id, share::DOUBLE AS allocated FROM shares WHERE share > 0
