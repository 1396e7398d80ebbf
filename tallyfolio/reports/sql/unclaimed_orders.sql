-- The orders that no ledger row names and no claim asks for.
SELECT * FROM ${available_orders} o
WHERE NOT EXISTS (FROM hotel_statement c WHERE c.supplier_id = o.supplier_id AND c.record_locator = o.record_locator)
