-- The exact statistics of the four current tables.
SELECT 'hotel_supplier' AS table_name, * FROM (WITH profiled AS (FROM hotel_supplier) FROM ${column_profile})
UNION ALL SELECT 'hotel_statement', * FROM (WITH profiled AS (FROM hotel_statement) FROM ${column_profile})
UNION ALL SELECT 'payment_order', * FROM (WITH profiled AS (FROM payment_order) FROM ${column_profile})
UNION ALL SELECT 'conciliation', * FROM (WITH profiled AS (FROM conciliation) FROM ${column_profile})
