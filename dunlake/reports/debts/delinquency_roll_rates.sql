SELECT month_end, from_state, to_state, count(*) AS num_deudas, sum(opening)::DOUBLE AS opening_saldo,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_state) AS roll_rate
FROM debt_moves
GROUP BY month_end, from_state, to_state
