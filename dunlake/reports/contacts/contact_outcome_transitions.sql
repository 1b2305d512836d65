WITH steps AS (
    SELECT resultado AS from_resultado, lead(resultado) OVER sequence AS to_resultado,
           lead(fecha_gestion) OVER sequence - fecha_gestion AS gap
    FROM (SELECT DISTINCT customer_id, fecha_gestion, gestion_id, resultado FROM silver_gestiones)
    WHERE fecha_gestion IS NOT NULL
    WINDOW sequence AS (PARTITION BY customer_id ORDER BY fecha_gestion, gestion_id, resultado NULLS FIRST)
)
SELECT from_resultado, to_resultado, count(*) AS num_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_resultado) AS transition_share, avg(gap) AS mean_gap_days
FROM steps
WHERE gap IS NOT NULL
GROUP BY from_resultado, to_resultado
