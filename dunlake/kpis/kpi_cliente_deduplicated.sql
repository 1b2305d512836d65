WITH owed AS (
    SELECT customer_id, sum(monto_deuda) AS amount, count(DISTINCT debt_id) AS num_deudas,
           min(parsed) AS min_fecha_vencimiento, max(parsed) AS max_fecha_vencimiento
    FROM (SELECT DISTINCT * FROM deuda) LEFT JOIN date_readings ON raw_text = fecha_vencimiento
    WHERE debt_id IS NOT NULL GROUP BY customer_id
),
paid AS (
    SELECT customer_id, sum(monto_pago) AS amount, count(DISTINCT payment_id) AS num_pagos,
           min(parsed) AS min_fecha_pago, max(parsed) AS max_fecha_pago
    FROM (SELECT DISTINCT * FROM pagos) LEFT JOIN date_readings ON raw_text = fecha_pago
    WHERE payment_id IS NOT NULL GROUP BY customer_id
),
contacts AS (
    SELECT customer_id, count(*) AS attempts, count(DISTINCT upper(trim(canal, ' '))) AS channels,
           max(parsed) AS ultima_gestion
    FROM (SELECT DISTINCT * FROM gestiones_cobranza) LEFT JOIN date_readings ON raw_text = fecha_gestion
    WHERE gestion_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, dni, nombre,
       coalesce(owed.amount, 0) AS total_deuda, num_deudas, min_fecha_vencimiento, max_fecha_vencimiento,
       coalesce(paid.amount, 0) AS total_pagado, num_pagos, min_fecha_pago, max_fecha_pago,
       total_deuda - total_pagado AS deuda_pendiente, total_pagado / nullif(total_deuda, 0) AS tasa_recuperacion,
       coalesce(attempts, 0) AS num_gestiones, coalesce(channels, 0) AS num_canales, ultima_gestion
FROM (SELECT DISTINCT * FROM clientes WHERE customer_id IS NOT NULL)
LEFT JOIN owed USING (customer_id) LEFT JOIN paid USING (customer_id) LEFT JOIN contacts USING (customer_id)
