-- The old orders after a statement run.
SELECT o.* REPLACE (coalesce(d.status, rtrim(o.status, ' ')) AS status, coalesce(d.modified, o.modified) AS modified)
FROM legacy_payment_order o
LEFT JOIN ${reconcile_legacy_statements} d ON d.payment_order_id = o.id AND d.status = 'CONCILIATED'
