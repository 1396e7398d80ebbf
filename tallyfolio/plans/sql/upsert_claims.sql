-- The claims table after the feed is merged in, with the action taken per claim.
WITH winners AS ${stream_upsert_claims}, actions AS (
    SELECT coalesce(c.id, w.hotel_statement_id) AS id, CASE
        WHEN w.message_id IS NULL THEN 'UNCHANGED'
        WHEN c.id IS NULL THEN 'INSERTED'
        WHEN c.id IN (SELECT hotel_statement_id FROM conciliation) THEN 'LOCKED'
        WHEN c.modified >= w.modified THEN 'STALE'
        ELSE 'UPDATED'
    END AS action
    FROM hotel_statement c FULL JOIN winners w ON w.hotel_statement_id = c.id
)
SELECT id, record_locator, supplier_id, amount, currency, created, modified, action
FROM actions JOIN hotel_statement USING (id) WHERE action NOT IN ('INSERTED', 'UPDATED')
UNION ALL
SELECT id, record_locator, supplier_id, amount, currency, created, modified, action
FROM actions JOIN winners ON hotel_statement_id = id WHERE action IN ('INSERTED', 'UPDATED')
