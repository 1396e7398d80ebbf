-- The unmatched claims and unclaimed orders whose locators differ in exactly one position.
SELECT hotel_statement_id, payment_order_id, claim_locator, order_locator,
    CAST(differences[1] AS INTEGER) AS typo_position, same_amount
FROM (
    SELECT c.id AS hotel_statement_id, o.id AS payment_order_id,
        c.record_locator AS claim_locator, o.record_locator AS order_locator,
        [i FOR i IN range(1, length(c.record_locator) + 1) IF c.record_locator[i] <> o.record_locator[i]]
            AS differences,
        (c.amount = o.total_cost AND c.currency = o.total_cost_currency) IS TRUE AS same_amount
    FROM ${unmatched_claims} c
    JOIN ${unclaimed_orders} o
        ON o.supplier_id = c.supplier_id AND length(o.record_locator) = length(c.record_locator)
)
WHERE len(differences) = 1
