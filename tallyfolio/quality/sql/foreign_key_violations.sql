-- Supplier ids and outcome codes that point to nothing.
WITH readable AS (
    SELECT *, TRY_CAST(bare AS BIGINT) AS number FROM ${dump_values}
    WHERE column_name IN ('id', 'supplier_id') AND problem IS NULL
)
SELECT table_name, line_no AS row_key, column_name, number AS missing_value FROM readable
WHERE column_name = 'supplier_id'
    AND number NOT IN (SELECT number FROM readable WHERE table_name = 'import_supplier')
UNION ALL
SELECT 'hotel_statement', id, 'supplier_id', supplier_id FROM hotel_statement
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM hotel_supplier)
UNION ALL
SELECT 'payment_order', id, 'supplier_id', supplier_id FROM payment_order
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM hotel_supplier)
UNION ALL
SELECT 'conciliation', id, 'status_id', status_id FROM conciliation WHERE status_id NOT BETWEEN 1 AND 5
