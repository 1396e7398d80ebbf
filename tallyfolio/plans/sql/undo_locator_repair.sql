-- The old claims and orders as they were, with the locators that a repair had given them.
SELECT table_name, id, if(kept_id IS NULL, record_locator, new_locator) AS repaired_locator, record_locator,
    kept_id IS NOT NULL AS restored, supplier_id, status, modified
FROM (
    SELECT 'legacy_hotel_statement' AS table_name, * FROM legacy_hotel_statement
    UNION ALL BY NAME
    SELECT 'legacy_payment_order' AS table_name, * FROM legacy_payment_order
) LEFT JOIN ${repair_locators} USING (table_name, id)
