-- The verdict on the first message of each new claim.
WITH screened AS (
    SELECT hotel_statement_id, message_id, record_locator, supplier_id, amount, currency, CASE
        WHEN strlen(record_locator) > 6 OR strlen(currency) > 3 THEN 'TOO_LONG'
        WHEN record_locator <> upper(record_locator) THEN 'NOT_UPPER_CASE'
        WHEN supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM hotel_supplier) THEN 'UNKNOWN_SUPPLIER'
        WHEN record_locator IN (SELECT record_locator FROM hotel_statement) THEN 'LOCATOR_TAKEN'
    END AS fault
    FROM (FROM claim_feed QUALIFY row_number() OVER (PARTITION BY hotel_statement_id ORDER BY message_id) = 1)
    WHERE hotel_statement_id IS NOT NULL AND hotel_statement_id NOT IN (SELECT id FROM hotel_statement)
)
SELECT * EXCLUDE (fault), coalesce(
    fault,
    if(count(record_locator) OVER (PARTITION BY fault, record_locator ORDER BY message_id) > 1,
        'LOCATOR_REPEATED', 'ADMITTED')
) AS verdict
FROM screened
