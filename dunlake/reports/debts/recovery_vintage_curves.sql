WITH cohorts AS (
    SELECT *, date_trunc('month', due)::DATE AS vintage
    FROM debts WHERE due BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
),
points AS (
    SELECT vintage, unnest(range(date_diff('month', vintage, DATE '2025-12-01') + 1))::INT AS months_since,
           count(*) AS num_deudas, sum(owed)::DOUBLE AS total_deuda
    FROM cohorts GROUP BY vintage
),
curves AS (
    SELECT *, (SELECT coalesce(sum(exact), 0)::DOUBLE FROM cohorts c JOIN payment_rows USING (debt_id)
               WHERE c.vintage = points.vintage
                 AND fecha_pago <= last_day(points.vintage + to_months(months_since))) AS paid_to_date
    FROM points
)
SELECT *, paid_to_date / nullif(total_deuda, 0) AS tasa_recuperacion FROM curves
