-- The bookings with more than one old claim.
SELECT supplier_id, lower(record_locator) AS locator, count(*) AS claim_count, min(id) AS first_claim_id,
    count(DISTINCT rtrim(statement_locator, ' ')) AS statement_count, count(DISTINCT amount) AS amount_count,
    count(*) FILTER (trim(status, ' ') = 'CONCILIATED') AS accepted_claims,
    count(*) FILTER (trim(status, ' ') = 'PENDING') AS pending_claims
FROM legacy_hotel_statement
WHERE supplier_id IS NOT NULL AND record_locator IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
