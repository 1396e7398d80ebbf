-- The claims whose booking no order has.
SELECT * FROM hotel_statement c
WHERE NOT EXISTS (FROM payment_order o WHERE o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator)
