SELECT ['both', 'categoria', 'estado', 'all'][grouping(categoria, estado) + 1] AS scope, categoria, estado,
       count(*) AS num_deudas, count(DISTINCT customer_id) AS num_clientes,
       sum(owed)::DOUBLE AS total_deuda, sum(paid)::DOUBLE AS total_pagado,
       total_pagado / nullif(total_deuda, 0) AS tasa_recuperacion
FROM ledger
GROUP BY CUBE (categoria, estado)
HAVING count(*) > 0
