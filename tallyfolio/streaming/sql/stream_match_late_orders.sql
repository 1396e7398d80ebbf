-- Each claim with the orders of its booking that were created in its time range.
SELECT c.id AS hotel_statement_id, o.id AS payment_order_id, c.supplier_id,
    CASE WHEN o.id IS NULL THEN 'UNMATCHED' WHEN o.created > c.created THEN 'LATE_ORDER' ELSE 'ON_TIME' END AS state
FROM hotel_statement c
LEFT JOIN payment_order o ON o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator
    AND o.created BETWEEN c.created - INTERVAL 400 DAY AND c.created + INTERVAL 30 DAY
WHERE c.created IS NOT NULL
