WITH contacts AS (
    SELECT customer_id, date_trunc('month', fecha_gestion)::DATE AS month_start, min(fecha_gestion) AS contacted_on
    FROM silver_gestiones WHERE fecha_gestion IS NOT NULL GROUP BY ALL
),
promises AS (
    SELECT *, (SELECT min(fecha_promesa) FROM promise_rows p WHERE p.customer_id = contacts.customer_id
               AND fecha_promesa BETWEEN contacted_on AND last_day(month_start)) AS promised_on
    FROM contacts
),
payments AS (
    SELECT *, (SELECT min(fecha_pago) FROM payment_rows p WHERE p.customer_id = promises.customer_id AND exact > 0
               AND fecha_pago BETWEEN promised_on AND last_day(month_start)) AS paid_on
    FROM promises
)
SELECT month_start, count(*) AS contacted, count(promised_on) AS promised, count(paid_on) AS paid,
       promised / contacted AS promise_rate, paid / nullif(promised, 0) AS pay_rate
FROM payments
GROUP BY month_start
