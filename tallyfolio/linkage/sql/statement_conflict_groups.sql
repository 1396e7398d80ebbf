-- Each statement with all those that a chain of shared bookings reaches.
WITH RECURSIVE billed AS (
    SELECT rtrim(statement_locator, ' ') AS name, supplier_id, lower(record_locator) AS locator
    FROM legacy_hotel_statement WHERE statement_locator IS NOT NULL
), sizes AS (
    SELECT name, count(*) AS claims FROM billed GROUP BY name
), links AS (
    SELECT DISTINCT a.name AS here, b.name AS there FROM billed a JOIN billed b USING (supplier_id, locator)
), reached(name, other) AS (
    SELECT name, name FROM sizes
    UNION
    SELECT name, there FROM reached JOIN links ON here = other
)
SELECT r.name AS statement_locator, min(other) AS group_locator, count(*) AS group_statements,
    CAST(sum(claims) AS BIGINT) AS group_claims
FROM reached r JOIN sizes s ON s.name = r.other
GROUP BY r.name
