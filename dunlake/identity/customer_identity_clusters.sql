WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, kind, regexp_replace(value, '[^0-9]', '', 'g') AS digits
    FROM (
        SELECT customer_id, 'dni' AS kind, dni AS value FROM silver_clientes
        UNION ALL SELECT customer_id, 'telefono', telefono FROM silver_clientes
    )
    WHERE length(digits) >= 8 AND digits <> repeat(digits[1], length(digits))
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM holders a JOIN holders b USING (kind, digits)
),
reach(customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM silver_clientes
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, cluster_id, count(*) OVER cluster AS cluster_size, (sum(owed) OVER cluster)::DOUBLE AS cluster_deuda
FROM (SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY customer_id)
JOIN customer_totals USING (customer_id)
WINDOW cluster AS (PARTITION BY cluster_id)
