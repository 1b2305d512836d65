WITH cells AS (
    SELECT ruta, column_index, raw_name,
           CASE WHEN cells[column_index] NOT IN (
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
               '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'
           ) THEN cells[column_index] END AS cell
    FROM csv_headers JOIN csv_records USING (ruta)
    WHERE regexp_full_match(ruta, 'raw/[^/]*\.csv')
)
SELECT ruta[5:-5] AS table_name, column_index, raw_name AS column_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) AND count(try_cast(cell AS BIGINT)) = count(cell)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) - count(cell) AS null_cells
FROM cells
GROUP BY ruta, column_index, raw_name
