WITH debtors AS (
    SELECT categoria, customer_id, sum(owed - paid) AS balance, count(*) AS num_deudas
    FROM ledger WHERE owed > paid GROUP BY categoria, customer_id
)
SELECT categoria, (row_number() OVER (PARTITION BY categoria ORDER BY balance DESC, customer_id))::INT AS debtor_rank,
       customer_id, (SELECT min(nombre) FROM silver_clientes c WHERE c.customer_id = debtors.customer_id) AS nombre,
       balance::DOUBLE AS saldo, num_deudas
FROM debtors
QUALIFY debtor_rank <= 20
