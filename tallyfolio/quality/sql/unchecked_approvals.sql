-- The acceptances that rest on a missing value or a wildcard.
SELECT l.id AS conciliation_id, l.hotel_statement_id, l.payment_order_id, c.supplier_id, l.conciliated_amount,
    o.checkout IS NULL AS no_checkout,
    c.currency IS NULL OR o.total_cost_currency IS NULL AS no_currency,
    (c.currency <> o.total_cost_currency AND regexp_matches(c.currency, '[_%]')) IS TRUE AS wildcard_currency
FROM conciliation l
JOIN hotel_statement c ON c.id = l.hotel_statement_id
JOIN payment_order o ON o.id = l.payment_order_id
WHERE l.status_id = 5 AND (no_checkout OR no_currency OR wildcard_currency)
