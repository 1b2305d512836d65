WITH without_copies AS (
    SELECT debt_id, min(customer_id) AS customer_id, min(estado) AS estado, min(fecha_vencimiento) AS due,
           sum(exact) AS owed,
           (SELECT coalesce(sum(exact), 0) FROM (SELECT DISTINCT * FROM payment_rows) p WHERE p.debt_id = d.debt_id)
               AS paid
    FROM (SELECT DISTINCT * FROM debt_rows) d GROUP BY debt_id
),
claims AS (
    SELECT *, trim(regexp_replace(strip_accents(estado), '[^A-Z0-9]+', ' ', 'g')) AS claim,
           claim IN ('EN MORA', 'VIA JUDICIAL', 'CASTIGADA') AS in_arrears
    FROM without_copies WHERE owed > 0
)
SELECT debt_id, customer_id, estado, due AS fecha_vencimiento, (owed - paid)::DOUBLE AS saldo,
       CASE WHEN claim = 'CANCELADA' AND owed > paid THEN 'paid_off_with_balance'
            WHEN (claim IN ('POR VENCER', 'REFINANCIADA') OR in_arrears) AND owed <= paid THEN 'open_without_balance'
            WHEN claim = 'POR VENCER' AND due < DATE '2025-12-31' THEN 'already_due'
            WHEN in_arrears AND due > DATE '2025-12-31' THEN 'not_yet_due'
            WHEN claim IN ('CANCELADA', 'POR VENCER', 'REFINANCIADA') OR in_arrears THEN NULL
            ELSE 'unknown_status' END AS finding
FROM claims
WHERE finding IS NOT NULL
