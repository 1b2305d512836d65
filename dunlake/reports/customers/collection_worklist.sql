WITH ranked AS (
    SELECT customer_id, (owed - paid)::DOUBLE AS deuda_pendiente,
           (SELECT max(fecha_gestion) FROM silver_gestiones g
            WHERE g.customer_id = c.customer_id AND fecha_gestion <= DATE '2025-12-31') AS ultima_gestion,
           row_number() OVER (ORDER BY owed - paid DESC, customer_id) AS priority
    FROM customer_totals c
    WHERE owed > paid
      AND customer_id IN (SELECT customer_id FROM debt_rows WHERE fecha_vencimiento < DATE '2025-12-31')
      AND customer_id NOT IN (
          SELECT customer_id FROM silver_gestiones WHERE fecha_gestion BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
      )
),
agents AS (
    SELECT list(DISTINCT gestor_id ORDER BY gestor_id) AS ids FROM gestores WHERE activo AND gestor_id IS NOT NULL
)
SELECT ranked.*, ids[(priority - 1) % len(ids) + 1] AS gestor_id FROM ranked, agents
