-- The locators of the old claims and orders in one table.
SELECT 'legacy_hotel_statement' AS table_name, id, record_locator, supplier_id FROM legacy_hotel_statement
UNION ALL
SELECT 'legacy_payment_order', id, record_locator, supplier_id FROM legacy_payment_order
