-- The claims refused for their currency, by supplier and pair of currencies.
SELECT c.supplier_id, c.currency AS claimed_currency, o.total_cost_currency AS expected_currency,
    count(*) AS claim_count, CAST(coalesce(sum(c.amount), 0) AS DECIMAL(20, 2)) AS claimed_total,
    CAST(coalesce(sum(o.total_cost), 0) AS DECIMAL(20, 2)) AS expected_total,
    (upper(trim(c.currency, ' ')) = upper(trim(o.total_cost_currency, ' '))) IS TRUE AS spelling_only
FROM hotel_statement c
JOIN (
    FROM payment_order QUALIFY id = min(id) OVER (PARTITION BY supplier_id, record_locator)
) o ON o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator
WHERE c.id IN (SELECT hotel_statement_id FROM conciliation WHERE status_id = 2)
GROUP BY 1, 2, 3
