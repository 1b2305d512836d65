-- Views that the cross-check statements share: parsed dates, Silver rows, the debt ledger and CSV cells.
-- `exact` is an amount in whole cents, held as a decimal.
WITH date_texts AS (
    SELECT fecha_registro AS raw_text FROM clientes
    UNION SELECT fecha_vencimiento FROM deuda
    UNION SELECT fecha_pago FROM pagos
    UNION SELECT fecha_gestion FROM gestiones_cobranza
    UNION SELECT fecha_promesa FROM promesas_pago
    UNION SELECT fecha FROM dim_calendario
),
date_readings AS (
    SELECT raw_text,
           regexp_full_match(raw_text, '\d\d/\d\d/\d{4}') AND raw_text NOT LIKE '%0000' AS slashed,
           CASE WHEN slashed THEN try_strptime(raw_text, '%d/%m/%Y')::DATE END AS day_first,
           CASE WHEN slashed THEN try_strptime(raw_text, '%m/%d/%Y')::DATE END AS month_first,
           regexp_extract(
               raw_text, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd']
           ) AS parts,
           CASE WHEN parts['y'] > '0000' THEN try_cast(
               concat_ws('-', parts['y'], coalesce(nullif(parts['m'], ''), '1'),
                         coalesce(nullif(parts['d'], ''), '1')) AS DATE
           ) END AS iso,
           coalesce(day_first, month_first, iso) AS parsed
    FROM date_texts
),
silver_clientes AS (
    SELECT t.* REPLACE (r.parsed AS fecha_registro)
    FROM clientes t LEFT JOIN date_readings r ON r.raw_text = t.fecha_registro
    WHERE customer_id IS NOT NULL
),
silver_deuda AS (
    SELECT t.* REPLACE (r.parsed AS fecha_vencimiento, upper(trim(estado, ' ')) AS estado)
    FROM deuda t LEFT JOIN date_readings r ON r.raw_text = t.fecha_vencimiento
    WHERE debt_id IS NOT NULL AND customer_id IS NOT NULL
),
silver_pagos AS (
    SELECT t.* REPLACE (r.parsed AS fecha_pago)
    FROM pagos t LEFT JOIN date_readings r ON r.raw_text = t.fecha_pago
    WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL
),
silver_gestiones AS (
    SELECT t.* REPLACE (r.parsed AS fecha_gestion, upper(trim(resultado, ' ')) AS resultado,
                        upper(trim(canal, ' ')) AS canal)
    FROM gestiones_cobranza t LEFT JOIN date_readings r ON r.raw_text = t.fecha_gestion
    WHERE gestion_id IS NOT NULL AND customer_id IS NOT NULL
),
silver_productos AS (
    SELECT product_id, trim(producto, ' ') AS producto, upper(trim(categoria, ' ')) AS categoria
    FROM productos
    WHERE product_id IS NOT NULL
),
silver_promesas AS (
    SELECT t.* REPLACE (r.parsed AS fecha_promesa)
    FROM promesas_pago t LEFT JOIN date_readings r ON r.raw_text = t.fecha_promesa
    WHERE promesa_id IS NOT NULL AND customer_id IS NOT NULL
),
debt_rows AS (
    SELECT *, CASE WHEN abs(monto_deuda) < 1e13 THEN monto_deuda::VARCHAR::DECIMAL(18, 2) END AS exact FROM silver_deuda
),
payment_rows AS (
    SELECT *, CASE WHEN abs(monto_pago) < 1e13 THEN monto_pago::VARCHAR::DECIMAL(18, 2) END AS exact FROM silver_pagos
),
promise_rows AS (
    SELECT *, CASE WHEN abs(monto_prometido) < 1e13 THEN monto_prometido::VARCHAR::DECIMAL(18, 2) END AS exact
    FROM silver_promesas
),
debts AS (
    SELECT *, (SELECT min(categoria) FROM silver_productos p WHERE p.product_id = d.product_id) AS categoria
    FROM (
        SELECT debt_id, min(customer_id) AS customer_id, min(product_id) AS product_id,
               min(fecha_vencimiento) AS due, min(estado) AS estado, coalesce(sum(exact), 0) AS owed
        FROM debt_rows
        GROUP BY debt_id
    ) d
),
ledger AS (
    SELECT *, (SELECT coalesce(sum(exact), 0) FROM payment_rows p WHERE p.debt_id = d.debt_id) AS paid FROM debts d
),
debt_states AS (
    SELECT debt_id, month_end,
           owed - (SELECT coalesce(sum(exact), 0) FROM payment_rows p
                   WHERE p.debt_id = d.debt_id AND p.fecha_pago <= month_end) AS balance,
           month_end - due AS overdue
    FROM debts d, (SELECT last_day(DATE '2023-12-01' + to_months(n::INT)) AS month_end FROM range(25) months(n))
    WHERE due IS NOT NULL
),
named_debt_states AS (
    SELECT *, CASE WHEN balance <= 0 THEN 'settled' WHEN overdue <= 0 THEN 'not_due' WHEN overdue <= 30 THEN '1-30'
                   WHEN overdue <= 60 THEN '31-60' WHEN overdue <= 90 THEN '61-90' ELSE '91+' END AS state
    FROM debt_states
),
debt_moves AS (
    SELECT b.month_end, a.state AS from_state, b.state AS to_state, a.balance AS opening
    FROM named_debt_states a
    JOIN named_debt_states b ON a.debt_id = b.debt_id AND b.month_end = last_day(a.month_end + 1)
),
customer_totals AS (
    SELECT customer_id,
           (SELECT coalesce(sum(exact), 0) FROM debt_rows d WHERE d.customer_id = c.customer_id) AS owed,
           (SELECT coalesce(sum(exact), 0) FROM payment_rows p WHERE p.customer_id = c.customer_id) AS paid,
           (SELECT count(*) FROM silver_gestiones g WHERE g.customer_id = c.customer_id) AS contacts
    FROM (SELECT DISTINCT customer_id FROM silver_clientes) c
),
csv_lines AS (
    SELECT linea_id, ruta, linea,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(linea || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT linea_id, ruta, linea FROM lineas_csv WHERE ruta IN (SELECT ruta FROM archivos_csv)
        UNION ALL SELECT NULL, ruta, cabecera FROM archivos_csv
    )
    WHERE trim(linea, ' ' || chr(9)) <> ''
),
csv_records AS (SELECT * FROM csv_lines WHERE linea_id IS NOT NULL),
csv_headers AS (
    SELECT ruta, generate_subscripts(cells, 1)::INT AS column_index, unnest(cells) AS raw_name
    FROM csv_lines
    WHERE linea_id IS NULL
)
