WITH days AS (
    SELECT customer_id, fecha_gestion AS fecha, count(DISTINCT gestion_id) AS attempts
    FROM silver_gestiones WHERE fecha_gestion IS NOT NULL GROUP BY ALL
)
SELECT a.customer_id, a.fecha, a.attempts AS attempts_that_day, sum(b.attempts)::BIGINT AS attempts_7_days
FROM days a JOIN days b ON a.customer_id = b.customer_id AND b.fecha BETWEEN a.fecha - 6 AND a.fecha
GROUP BY ALL
HAVING sum(b.attempts) > 7
