WITH weighed AS (
    SELECT CASE WHEN abs(monto_deuda) < 1e13 THEN monto_deuda::VARCHAR::DECIMAL(18, 2) END AS exact,
           debt_id IS NOT NULL AND customer_id IS NOT NULL AS kept,
           (SELECT count(*) FROM clientes WHERE clientes.customer_id = deuda.customer_id) AS c,
           (SELECT count(*) FROM productos WHERE productos.product_id = deuda.product_id) AS p
    FROM deuda
)
SELECT item, coalesce(amount, 0)::DOUBLE AS amount
FROM (
    SELECT 'raw', sum(exact) FROM weighed
    UNION ALL SELECT 'rejected', sum(exact) FROM weighed WHERE NOT kept
    UNION ALL SELECT 'silver', sum(exact) FROM weighed WHERE kept
    UNION ALL SELECT 'unknown_customer', sum(exact) FROM weighed WHERE kept AND c = 0
    UNION ALL SELECT 'repeated_customer', sum(exact * (c - 1)) FROM weighed WHERE kept AND c > 1
    UNION ALL SELECT 'repeated_product', sum(exact * (p - 1)) FROM weighed WHERE kept AND p > 1
    UNION ALL SELECT 'kpi_cliente', sum(exact * c) FROM weighed WHERE kept
    UNION ALL SELECT 'kpi_deuda_categoria', sum(exact * greatest(p, 1)) FROM weighed WHERE kept
) items(item, amount)
