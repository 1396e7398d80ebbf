-- The old claims and orders whose locator is not upper case.
SELECT table_name, id, record_locator, upper(record_locator) AS upper_locator
FROM ${legacy_locators} WHERE record_locator <> upper(record_locator)
