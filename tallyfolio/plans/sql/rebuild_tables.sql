-- The control totals that a rebuild must preserve.
SELECT table_name, group_key, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS amount_total
FROM (
    SELECT 'hotel_statement' AS table_name, supplier_id AS group_key, id, amount FROM hotel_statement
    UNION ALL SELECT 'payment_order', supplier_id, id, total_cost FROM payment_order
    UNION ALL SELECT 'conciliation', status_id, id, conciliated_amount FROM conciliation
)
GROUP BY ALL
