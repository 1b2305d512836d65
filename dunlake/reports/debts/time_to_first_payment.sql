WITH observed AS (
    SELECT categoria, due,
           (SELECT min(fecha_pago) FROM payment_rows p
            WHERE p.debt_id = debts.debt_id AND exact > 0 AND fecha_pago <= DATE '2025-12-31') AS first_paid
    FROM debts
    WHERE owed > 0 AND due BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
),
durations AS (
    SELECT categoria, greatest(coalesce(first_paid, DATE '2025-12-31') - due, 0)::INT AS duration_days,
           (sum(count(*)) OVER (PARTITION BY categoria ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(first_paid) AS num_paid, count(*) - count(first_paid) AS num_censored
    FROM observed GROUP BY categoria, duration_days
)
SELECT *, product(1 - num_paid / at_risk) OVER (PARTITION BY categoria ORDER BY duration_days) AS share_unpaid
FROM durations
