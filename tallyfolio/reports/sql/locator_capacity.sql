-- The booking codes first used in each month.
SELECT *, used_codes / 2176782336 AS used_share, (2176782336 - used_codes) / new_codes AS months_left
FROM (
    SELECT month, count(*) AS new_codes, CAST(sum(count(*)) OVER (ORDER BY month) AS BIGINT) AS used_codes
    FROM (
        SELECT CAST(date_trunc('month', min(created)) AS DATE) AS month
        FROM (FROM hotel_statement UNION ALL BY NAME FROM payment_order)
        WHERE regexp_full_match(record_locator, '[A-Za-z0-9]{6}') AND created IS NOT NULL
        GROUP BY lower(record_locator)
    )
    GROUP BY month
)
