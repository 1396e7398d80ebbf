-- The locator changes that make the old tables fit for migration.
SELECT table_name, id, record_locator AS old_locator,
    if(id = min(id) OVER same, upper(record_locator), NULL) AS new_locator, min(id) OVER same AS kept_id
FROM ${legacy_locators}
WINDOW same AS (PARTITION BY table_name, upper(record_locator))
QUALIFY new_locator IS DISTINCT FROM old_locator
