-- The feed's volume and lateness per day of receipt.
SELECT CAST(received AS DATE) AS day, count(*) AS messages,
    count(*) FILTER (hotel_statement_id IS NULL OR modified IS NULL) AS unusable,
    count(*) FILTER (received > modified + INTERVAL 24 HOUR) AS late,
    CAST(floor(max(epoch_us(received) - epoch_us(modified)) * 0.000001) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM claim_feed)
GROUP BY 1
