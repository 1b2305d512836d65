SELECT fecha, es_habil,
       count(DISTINCT payment_id) FILTER (fecha_pago = fecha) AS num_pagos,
       count(DISTINCT customer_id) FILTER (fecha_pago = fecha) AS num_clientes,
       coalesce(sum(exact) FILTER (fecha_pago = fecha), 0)::DOUBLE AS total_pagado,
       coalesce(sum(exact) FILTER (fecha_pago >= date_trunc('month', fecha)), 0)::DOUBLE AS month_to_date,
       coalesce(sum(exact) FILTER (fecha_pago >= fecha - 6), 0)::DOUBLE AS last_7_days
FROM (
    SELECT parsed, bool_or(es_habil) FROM dim_calendario JOIN date_readings ON raw_text = fecha
    WHERE parsed IS NOT NULL GROUP BY parsed
) days(fecha, es_habil)
LEFT JOIN payment_rows ON fecha_pago BETWEEN fecha - 31 AND fecha
GROUP BY fecha, es_habil
