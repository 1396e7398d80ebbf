-- Why each claim that the next run will not find has no order.
SELECT hotel_statement_id, supplier_id,
    CASE
        WHEN record_locator IS NULL THEN 'NO_LOCATOR'
        WHEN own IS NOT NULL THEN 'ORDER_USED'
        WHEN elsewhere IS NOT NULL THEN 'OTHER_SUPPLIER'
        ELSE 'UNKNOWN_LOCATOR'
    END AS cause,
    coalesce(own, elsewhere) AS payment_order_id
FROM (
    SELECT d.hotel_statement_id, d.supplier_id, d.record_locator,
        min(o.id) FILTER (o.supplier_id = d.supplier_id) AS own,
        min(o.id) FILTER (o.supplier_id IS DISTINCT FROM d.supplier_id) AS elsewhere
    FROM ${run_decisions} d LEFT JOIN payment_order o ON o.record_locator = d.record_locator
    WHERE d.status_id = 4
    GROUP BY ALL
)
