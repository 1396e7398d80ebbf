-- The statements with pending claims.
SELECT rtrim(statement_locator, ' ') AS statement_locator, count(*) AS pending_claims, min(created) AS oldest_created
FROM legacy_hotel_statement WHERE trim(status, ' ') = 'PENDING'
GROUP BY 1
