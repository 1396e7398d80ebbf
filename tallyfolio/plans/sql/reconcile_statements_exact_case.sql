-- The statement run on locators written in hexadecimal, which keeps apart those that differ in case.
WITH spelled_claims AS (SELECT * REPLACE (hex(record_locator) AS record_locator) FROM legacy_hotel_statement),
    spelled_orders AS (SELECT * REPLACE (hex(record_locator) AS record_locator) FROM legacy_payment_order)
SELECT * FROM (
    WITH legacy_hotel_statement AS (FROM spelled_claims), legacy_payment_order AS (FROM spelled_orders)
    FROM ${reconcile_legacy_statements}
)
