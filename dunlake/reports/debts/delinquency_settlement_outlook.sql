WITH RECURSIVE chances AS (
    SELECT from_state, to_state, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS chance
    FROM debt_moves WHERE from_state <> 'settled' GROUP BY from_state, to_state
),
holdings AS (
    SELECT state, count(*) AS num_deudas, sum(balance)::DOUBLE AS saldo
    FROM named_debt_states WHERE month_end = DATE '2025-12-31' AND state <> 'settled' GROUP BY state
),
walk(state, months_ahead, now_in, chance) AS (
    SELECT state, 0, state, 1::DOUBLE FROM holdings
    UNION ALL
    SELECT state, months_ahead + 1, coalesce(to_state, now_in), sum(walk.chance * coalesce(chances.chance, 1))
    FROM walk LEFT JOIN chances ON from_state = now_in
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT state, months_ahead, num_deudas, saldo, coalesce(sum(chance) FILTER (now_in = 'settled'), 0) AS prob_settled,
       saldo * prob_settled AS expected_settled
FROM holdings JOIN walk USING (state)
WHERE months_ahead > 0
GROUP BY state, months_ahead, num_deudas, saldo
