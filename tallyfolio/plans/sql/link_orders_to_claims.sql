-- Each old order with the one claim that has its locator.
SELECT o.id, o.record_locator, count(c.id) AS claim_count, if(count(c.id) = 1, min(c.id), NULL) AS hotel_statement_id
FROM legacy_payment_order o
LEFT JOIN legacy_hotel_statement c ON lower(c.record_locator) = lower(o.record_locator)
GROUP BY o.id, o.record_locator
