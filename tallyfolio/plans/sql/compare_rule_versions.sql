-- The old claims that the statement run and the cut-over treat differently.
SELECT c.id AS hotel_statement_id, names.code AS old_status_id, n.status_id AS new_status_id,
    o.payment_order_id AS old_order_id, n.payment_order_id AS new_order_id, c.amount, c.currency
FROM legacy_hotel_statement c
LEFT JOIN ${reconcile_legacy_statements} o ON o.hotel_statement_id = c.id
LEFT JOIN ${outcome_names} names ON names.name = o.status
LEFT JOIN ${migrate_and_reconcile} n ON n.hotel_statement_id = c.id
WHERE old_status_id IS DISTINCT FROM new_status_id OR old_order_id IS DISTINCT FROM new_order_id
