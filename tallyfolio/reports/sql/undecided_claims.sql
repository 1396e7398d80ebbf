-- The claims without a ledger row.
SELECT c.id AS hotel_statement_id, c.supplier_id, c.amount, c.currency,
    CAST(DATE '2025-01-01' - CAST(c.created AS DATE) AS INTEGER) AS age_days, s.id IS NULL AS stuck
FROM hotel_statement c LEFT JOIN hotel_supplier s ON s.id = c.supplier_id
WHERE NOT EXISTS (FROM conciliation l WHERE l.hotel_statement_id = c.id)
