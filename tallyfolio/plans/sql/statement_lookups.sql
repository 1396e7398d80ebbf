-- Every pending claim of a statement with its supplier and its pending orders, matched in any case.
SELECT c.id AS hotel_statement_id, rtrim(c.statement_locator, ' ') AS statement_locator, c.amount, c.currency,
    s.id AS known_supplier, s.conciliation_tolerance_perc, s.conciliation_tolerance_max,
    o.id AS order_id, o.total_cost, o.total_cost_currency, o.checkout, coalesce(o.copies, 0) AS order_count,
    TIMESTAMP '2025-01-01' AS run_time
FROM legacy_hotel_statement c
LEFT JOIN hotel_supplier s ON s.id = c.supplier_id
LEFT JOIN (
    SELECT *, count(*) OVER booking AS copies FROM legacy_payment_order WHERE trim(status, ' ') = 'PENDING'
    WINDOW booking AS (PARTITION BY supplier_id, lower(record_locator))
    QUALIFY id = min(id) OVER booking
) o ON o.supplier_id = c.supplier_id AND lower(o.record_locator) = lower(c.record_locator)
WHERE trim(c.status, ' ') = 'PENDING' AND c.statement_locator IS NOT NULL
