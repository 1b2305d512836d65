WITH latest AS (
    SELECT p.customer_id, fecha_pago, gestion_id, canal, resultado, fecha_gestion
    FROM (SELECT DISTINCT customer_id, fecha_pago FROM silver_pagos) p
    JOIN silver_gestiones g ON g.customer_id = p.customer_id AND fecha_gestion BETWEEN fecha_pago - 30 AND fecha_pago
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p.customer_id, fecha_pago
        ORDER BY fecha_gestion DESC, gestion_id DESC, canal DESC NULLS LAST, resultado DESC NULLS LAST
    )
)
SELECT payment_id, customer_id, monto_pago, fecha_pago, gestion_id, canal, resultado, fecha_gestion,
       (fecha_pago - fecha_gestion)::INT AS days_since_contact
FROM silver_pagos LEFT JOIN latest USING (customer_id, fecha_pago)
