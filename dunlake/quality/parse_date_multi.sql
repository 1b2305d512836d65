WITH spellings(table_name, raw_text) AS (
    SELECT 'clientes', fecha_registro FROM clientes
    UNION ALL SELECT 'deuda', fecha_vencimiento FROM deuda
    UNION ALL SELECT 'pagos', fecha_pago FROM pagos
    UNION ALL SELECT 'gestiones_cobranza', fecha_gestion FROM gestiones_cobranza
    UNION ALL SELECT 'promesas_pago', fecha_promesa FROM promesas_pago
)
SELECT table_name, raw_text, parsed AS parsed_date,
       CASE WHEN raw_text IS NULL THEN 'missing' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first' WHEN iso IS NOT NULL THEN 'iso'
            ELSE 'unreadable' END AS reading,
       coalesce(day_first <> month_first, false) AS ambiguous, count(*) AS num_rows
FROM spellings LEFT JOIN date_readings USING (raw_text)
GROUP BY ALL
