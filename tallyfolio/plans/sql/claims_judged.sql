-- Every claim that has a supplier, decided or not, with the outcome that a run would give it.
SELECT *, ${outcome_rule} AS status_id
FROM (
    SELECT c.id AS hotel_statement_id, c.supplier_id, c.record_locator, c.amount, c.currency,
        s.conciliation_tolerance_perc, s.conciliation_tolerance_max, TIMESTAMP '2025-01-01' AS run_time,
        o.id AS order_id, o.total_cost, o.total_cost_currency, o.checkout
    FROM hotel_statement c
    JOIN hotel_supplier s ON s.id = c.supplier_id
    LEFT JOIN (
        FROM ${available_orders} QUALIFY row_number() OVER (PARTITION BY supplier_id, record_locator ORDER BY id) = 1
    ) o ON o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator
)
