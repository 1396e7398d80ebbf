-- The locators in the feed that several claims hold.
SELECT upper(trim(record_locator, ' ')) AS locator, count(DISTINCT id) AS holders,
    count(*) FILTER (is_stored) AS stored_holders, min(id) AS first_claim_id, max(id) AS last_claim_id
FROM (
    SELECT id, record_locator, true AS is_stored FROM hotel_statement
    UNION ALL SELECT hotel_statement_id, record_locator, false FROM claim_feed
)
WHERE id IS NOT NULL AND trim(record_locator, ' ') <> ''
GROUP BY 1 HAVING holders > 1 AND NOT bool_and(is_stored)
