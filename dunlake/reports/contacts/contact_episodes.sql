WITH gaps AS (
    SELECT *, fecha_gestion - lag(fecha_gestion) OVER (PARTITION BY customer_id ORDER BY fecha_gestion) AS gap
    FROM silver_gestiones WHERE fecha_gestion IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(gap <= 14, 0, 1)) OVER (PARTITION BY customer_id ORDER BY fecha_gestion) AS episode FROM gaps
)
SELECT customer_id, episode::INT AS episode_no, min(fecha_gestion) AS start_date, max(fecha_gestion) AS end_date,
       count(*) AS num_gestiones, count(DISTINCT canal) AS num_canales,
       list(resultado ORDER BY fecha_gestion, gestion_id, resultado NULLS FIRST)[-1] AS last_resultado
FROM numbered
GROUP BY customer_id, episode
