WITH standings AS (
    SELECT *, CASE WHEN owed <= 0 THEN 'no_debt' WHEN owed < paid THEN 'overpaid' WHEN owed = paid THEN 'settled'
                   WHEN paid <= 0 THEN 'unpaid' ELSE 'partly_paid' END AS standing
    FROM customer_totals
    UNION ALL SELECT *, 'all' FROM customer_totals
)
SELECT standing, count(*) AS num_clientes, count(*) FILTER (contacts = 0) AS never_contacted,
       sum(owed)::DOUBLE AS total_deuda, sum(paid)::DOUBLE AS total_pagado, sum(owed - paid)::DOUBLE AS deuda_pendiente,
       sum(contacts)::BIGINT AS num_gestiones, total_pagado / nullif(total_deuda, 0) AS tasa_recuperacion
FROM standings
GROUP BY standing
