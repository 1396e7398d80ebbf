-- The old claims and orders that share a locator within their table.
SELECT *, count(*) OVER same AS copies, min(id) OVER same AS first_id
FROM ${legacy_locators} WHERE record_locator IS NOT NULL
WINDOW same AS (PARTITION BY table_name, record_locator)
QUALIFY copies > 1
