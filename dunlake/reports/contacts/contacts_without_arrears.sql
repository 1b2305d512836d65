WITH days AS (
    SELECT customer_id, fecha_gestion AS fecha, count(*) AS num_gestiones
    FROM (SELECT DISTINCT * FROM silver_gestiones) WHERE fecha_gestion IS NOT NULL GROUP BY ALL
),
balances AS (
    SELECT *,
           (SELECT coalesce(sum(exact), 0) FROM (SELECT DISTINCT * FROM debt_rows) d
            WHERE d.customer_id = days.customer_id AND (fecha_vencimiento > fecha + 15) IS NOT TRUE)
         - (SELECT coalesce(sum(exact), 0) FROM (SELECT DISTINCT * FROM payment_rows) p
            WHERE p.customer_id = days.customer_id AND (fecha_pago >= fecha) IS NOT TRUE) AS due
    FROM days
)
SELECT customer_id, fecha, num_gestiones, due::DOUBLE AS balance FROM balances WHERE due <= 0
