-- The table rules that are broken once the feed is merged in. Ids are promised to be filled and unique.
WITH book AS (
    SELECT 'hotel_statement' AS table_name, * FROM ${upsert_claims}
    UNION ALL BY NAME SELECT 'payment_order' AS table_name, * FROM payment_order
    UNION ALL BY NAME SELECT 'hotel_supplier' AS table_name, * FROM hotel_supplier
)
SELECT table_name, id, 'TOO_LONG' AS rule, column_name
FROM book UNPIVOT (text FOR column_name IN (
    record_locator, currency, total_amount_currency, total_cost_currency,
    legal_name, tax_payer_id, country, conciliation_criteria, status
))
WHERE strlen(text) > CASE column_name
    WHEN 'record_locator' THEN 6 WHEN 'legal_name' THEN 100 WHEN 'tax_payer_id' THEN 20 WHEN 'country' THEN 2
    WHEN 'conciliation_criteria' THEN 10 WHEN 'status' THEN 10 ELSE 3 END
UNION ALL
SELECT table_name, id, 'NOT_UPPER_CASE', 'record_locator' FROM book WHERE record_locator <> upper(record_locator)
UNION ALL
SELECT table_name, id, 'REPEATED_LOCATOR', 'record_locator' FROM book
QUALIFY count(record_locator) OVER (PARTITION BY table_name, record_locator) > 1
UNION ALL
SELECT table_name, id, 'UNKNOWN_SUPPLIER', 'supplier_id' FROM book
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM hotel_supplier)
UNION ALL
SELECT 'conciliation', id, 'UNKNOWN_OUTCOME', 'status_id' FROM conciliation WHERE status_id NOT BETWEEN 1 AND 5
