-- The claims table after the feed is merged in under the table rules, with each action and reason for refusal.
WITH merged AS ${upsert_claims}, screened AS (
    SELECT m.id, m.record_locator, w.message_id, CASE
        WHEN strlen(m.record_locator) > 6 OR strlen(m.currency) > 3 THEN 'TOO_LONG'
        WHEN m.record_locator <> upper(m.record_locator) THEN 'NOT_UPPER_CASE'
        WHEN m.supplier_id IS NOT NULL AND m.supplier_id NOT IN (SELECT id FROM hotel_supplier) THEN 'UNKNOWN_SUPPLIER'
        WHEN EXISTS (FROM hotel_statement c WHERE c.record_locator = m.record_locator AND c.id <> m.id)
            THEN 'LOCATOR_TAKEN'
    END AS fault
    FROM merged m JOIN ${stream_upsert_claims} w ON w.hotel_statement_id = m.id
    WHERE action IN ('INSERTED', 'UPDATED')
), refused AS (
    SELECT id, coalesce(fault, 'LOCATOR_REPEATED') AS reason FROM screened
    QUALIFY fault IS NOT NULL OR count(record_locator) OVER (PARTITION BY fault, record_locator ORDER BY message_id) > 1
)
SELECT *, CAST(NULL AS VARCHAR) AS reason FROM merged ANTI JOIN refused USING (id)
UNION ALL
SELECT id, record_locator, supplier_id, amount, currency, created, modified, 'REFUSED', reason
FROM refused LEFT JOIN hotel_statement USING (id)
