-- Every order, once per decision.
SELECT o.id, o.record_locator, o.supplier_id, o.total_amount, o.total_amount_currency, o.total_cost,
    o.total_cost_currency, coalesce(l.status, 'PENDING') AS status, o.checkin, o.checkout,
    o.created, if(l.modified > o.modified, l.modified, o.modified) AS modified
FROM payment_order o LEFT JOIN ${ledger_with_status} l ON l.payment_order_id = o.id
