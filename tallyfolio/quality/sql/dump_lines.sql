-- The lines of the three dumps in one table.
SELECT 'import_supplier' AS table_name, * FROM import_supplier
UNION ALL BY NAME SELECT 'import_payment_order' AS table_name, * FROM import_payment_order
UNION ALL BY NAME SELECT 'import_hotel_statement' AS table_name, * FROM import_hotel_statement
