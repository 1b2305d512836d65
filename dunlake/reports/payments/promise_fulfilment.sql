WITH answered AS (
    SELECT *, (SELECT coalesce(sum(p.exact), 0) FROM payment_rows p
               WHERE p.customer_id = q.customer_id AND (q.debt_id IS NULL OR p.debt_id = q.debt_id)
                 AND fecha_pago BETWEEN fecha_promesa AND fecha_promesa + 14) AS paid
    FROM promise_rows q
)
SELECT promesa_id, customer_id, debt_id, monto_prometido, fecha_promesa,
       CASE WHEN fecha_promesa IS NOT NULL THEN paid::DOUBLE END AS paid_in_window,
       CASE WHEN fecha_promesa IS NULL OR exact IS NULL OR exact <= 0 THEN 'invalid'
            WHEN paid >= exact THEN 'kept'
            WHEN fecha_promesa + 14 > DATE '2025-12-31' THEN 'open'
            WHEN paid > 0 THEN 'partial'
            ELSE 'broken' END AS outcome
FROM answered
