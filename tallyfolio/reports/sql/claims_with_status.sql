-- Every claim, once per decision.
SELECT c.id, c.record_locator, c.supplier_id, c.amount, c.currency, coalesce(l.status, 'PENDING') AS status,
    c.created, if(l.modified > c.modified, l.modified, c.modified) AS modified
FROM hotel_statement c LEFT JOIN ${ledger_with_status} l ON l.hotel_statement_id = c.id
