-- The old claims after a statement run.
SELECT c.id, c.record_locator, c.supplier_id, c.amount, c.currency,
    rtrim(c.statement_locator, ' ') AS statement_locator, coalesce(d.status, rtrim(c.status, ' ')) AS status,
    c.created, if(d.status <> 'NOT_FOUND', d.modified, c.modified) AS modified
FROM legacy_hotel_statement c
LEFT JOIN ${reconcile_legacy_statements} d ON d.hotel_statement_id = c.id
