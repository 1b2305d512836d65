SELECT customer_id, debt_id, fecha_pago, exact::DOUBLE AS monto_pago, count(DISTINCT payment_id) AS num_payment_ids,
       min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id,
       (exact * (num_payment_ids - 1))::DOUBLE AS excess_amount
FROM payment_rows
WHERE exact > 0 AND fecha_pago IS NOT NULL
GROUP BY customer_id, debt_id, fecha_pago, exact
HAVING num_payment_ids > 1
