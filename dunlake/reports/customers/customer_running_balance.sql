SELECT customer_id, fecha, coalesce(sum(debit), 0)::DOUBLE AS charged, coalesce(sum(credit), 0)::DOUBLE AS paid,
       (sum(coalesce(sum(debit), 0) - coalesce(sum(credit), 0))
            OVER (PARTITION BY customer_id ORDER BY fecha NULLS FIRST))::DOUBLE AS balance
FROM (
    SELECT customer_id, fecha_vencimiento, exact, NULL FROM debt_rows
    UNION ALL SELECT customer_id, fecha_pago, NULL, exact FROM payment_rows
) movements(customer_id, fecha, debit, credit)
GROUP BY customer_id, fecha
