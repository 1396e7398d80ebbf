-- The orders that no ledger row names.
SELECT * FROM payment_order o WHERE NOT EXISTS (FROM conciliation l WHERE l.payment_order_id = o.id)
