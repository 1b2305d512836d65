WITH spellings(column_name, raw_text) AS (
    SELECT 'estado', estado FROM deuda
    UNION ALL SELECT 'resultado', resultado FROM gestiones_cobranza
    UNION ALL SELECT 'canal', canal FROM gestiones_cobranza
    UNION ALL SELECT 'categoria', categoria FROM productos
)
SELECT *, (sum(num_rows) OVER (PARTITION BY column_name, code))::BIGINT AS code_rows
FROM (
    SELECT column_name, raw_text, upper(trim(raw_text, ' ')) AS code, count(*) AS num_rows FROM spellings GROUP BY ALL
)
