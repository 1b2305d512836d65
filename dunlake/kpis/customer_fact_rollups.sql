WITH owed AS (
    SELECT customer_id, sum(monto_deuda) AS amount, count(DISTINCT debt_id) AS num_deudas,
           min(fecha_vencimiento) AS min_fecha_vencimiento, max(fecha_vencimiento) AS max_fecha_vencimiento
    FROM silver_deuda GROUP BY customer_id
),
paid AS (
    SELECT customer_id, sum(monto_pago) AS amount, count(DISTINCT payment_id) AS num_pagos,
           min(fecha_pago) AS min_fecha_pago, max(fecha_pago) AS max_fecha_pago
    FROM silver_pagos GROUP BY customer_id
),
contacts AS (
    SELECT customer_id, count(*) AS attempts, count(DISTINCT canal) AS channels, max(fecha_gestion) AS ultima_gestion
    FROM silver_gestiones GROUP BY customer_id
)
SELECT customer_id, customer_id IN (SELECT customer_id FROM silver_clientes) AS known_customer,
       owed.amount AS total_deuda, num_deudas, min_fecha_vencimiento, max_fecha_vencimiento,
       paid.amount AS total_pagado, num_pagos, min_fecha_pago, max_fecha_pago,
       attempts AS num_gestiones, channels AS num_canales, ultima_gestion
FROM owed FULL JOIN paid USING (customer_id) FULL JOIN contacts USING (customer_id)
