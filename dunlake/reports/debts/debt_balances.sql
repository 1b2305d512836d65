SELECT debt_id, customer_id, product_id, categoria, due AS fecha_vencimiento, estado,
       owed::DOUBLE AS monto_deuda, paid::DOUBLE AS total_pagado,
       (SELECT count(DISTINCT payment_id) FROM payment_rows p WHERE p.debt_id = ledger.debt_id) AS num_pagos,
       (SELECT max(fecha_pago) FROM payment_rows p WHERE p.debt_id = ledger.debt_id) AS ultimo_pago,
       (owed - paid)::DOUBLE AS saldo
FROM ledger
