WITH traced AS (
    SELECT r.payment_id, r.debt_id, r.customer_id, r.monto_pago, r.fecha_pago,
           o.payment_id AS original_payment_id, o.fecha_pago AS original_fecha_pago,
           (r.fecha_pago - o.fecha_pago)::INT AS days_to_reversal
    FROM (SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM payment_rows) WHERE exact < 0) r
    LEFT JOIN payment_rows o
           ON o.customer_id = r.customer_id AND o.debt_id IS NOT DISTINCT FROM r.debt_id AND o.exact = -r.exact
          AND o.fecha_pago BETWEEN r.fecha_pago - 90 AND r.fecha_pago
    QUALIFY 1 = row_number() OVER (PARTITION BY row_no ORDER BY o.fecha_pago DESC, o.payment_id DESC)
)
SELECT *, CASE WHEN original_payment_id IS NULL THEN 'unmatched'
               WHEN 1 = rank() OVER (
                   PARTITION BY customer_id, debt_id, monto_pago::VARCHAR::DECIMAL(18, 2), original_payment_id
                   ORDER BY fecha_pago, payment_id) THEN 'matched'
               ELSE 'already_reversed' END AS outcome
FROM traced
