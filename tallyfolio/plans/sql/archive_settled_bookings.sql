-- Every claim, order and ledger row with whether it moves to the archive.
WITH settled AS (
    SELECT id AS conciliation_id, hotel_statement_id, payment_order_id,
        CAST(date_trunc('month', created) AS DATE) AS archive_month
    FROM conciliation l
    WHERE status_id = 5 AND created < TIMESTAMP '2024-07-01'
        AND hotel_statement_id IN (SELECT id FROM hotel_statement) AND payment_order_id IN (SELECT id FROM payment_order)
        AND NOT EXISTS (FROM conciliation o WHERE o.id <> l.id AND o.hotel_statement_id = l.hotel_statement_id)
        AND NOT EXISTS (FROM conciliation o WHERE o.id <> l.id AND o.payment_order_id = l.payment_order_id)
)
SELECT table_name, id, conciliation_id IS NOT NULL AS archived, conciliation_id, archive_month
FROM (
    SELECT 'hotel_statement' AS table_name, id, s.* FROM hotel_statement LEFT JOIN settled s ON hotel_statement_id = id
    UNION ALL
    SELECT 'payment_order', id, s.* FROM payment_order LEFT JOIN settled s ON payment_order_id = id
    UNION ALL
    SELECT 'conciliation', id, s.* FROM conciliation LEFT JOIN settled s ON conciliation_id = id
)
