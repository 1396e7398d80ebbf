-- The latest version of each claim in the feed.
SELECT * EXCLUDE (received), count(*) OVER (PARTITION BY hotel_statement_id) AS versions
FROM (
    SELECT DISTINCT hotel_statement_id, message_id, record_locator, supplier_id, amount, currency,
        created, modified, received
    FROM claim_feed WHERE hotel_statement_id IS NOT NULL AND modified IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY hotel_statement_id ORDER BY modified DESC, message_id DESC) = 1
