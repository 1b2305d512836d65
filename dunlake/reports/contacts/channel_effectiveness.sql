WITH delays AS (
    SELECT *, (SELECT min(fecha_pago) FROM payment_rows p
               WHERE p.customer_id = g.customer_id AND exact > 0
                 AND fecha_pago BETWEEN fecha_gestion AND fecha_gestion + 7) - fecha_gestion AS delay
    FROM silver_gestiones g WHERE fecha_gestion IS NOT NULL
)
SELECT canal, resultado, count(*) AS num_gestiones, count(DISTINCT customer_id) AS num_clientes,
       count(delay) AS num_followed, count(delay) / count(*) AS follow_rate, avg(delay) AS mean_delay_days
FROM delays
GROUP BY canal, resultado
