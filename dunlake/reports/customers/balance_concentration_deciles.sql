WITH ranked AS (
    SELECT owed - paid AS balance,
           (10 * (row_number() OVER (ORDER BY owed - paid DESC, customer_id) - 1) // count(*) OVER () + 1)::INT
               AS decile
    FROM customer_totals WHERE owed > paid
)
SELECT decile, count(*) AS num_clientes, min(balance)::DOUBLE AS min_balance, max(balance)::DOUBLE AS max_balance,
       sum(balance)::DOUBLE AS total_balance,
       sum(balance)::DOUBLE / (sum(sum(balance)) OVER ())::DOUBLE AS balance_share,
       (sum(sum(balance)) OVER (ORDER BY decile))::DOUBLE / (sum(sum(balance)) OVER ())::DOUBLE AS cumulative_share
FROM ranked
GROUP BY decile
