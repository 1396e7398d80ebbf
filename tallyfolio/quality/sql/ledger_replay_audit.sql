-- The accepted and disputed decisions that the rules would not repeat.
SELECT conciliation_id, hotel_statement_id, order_id AS payment_order_id, recorded_status_id,
    ${outcome_rule} AS replayed_status_id, CAST(total_cost - amount AS DECIMAL(11, 2)) AS gap
FROM (
    SELECT l.id AS conciliation_id, l.hotel_statement_id, l.status_id AS recorded_status_id, l.created AS run_time,
        c.amount, c.currency, s.conciliation_tolerance_perc, s.conciliation_tolerance_max,
        o.id AS order_id, o.total_cost, o.total_cost_currency, o.checkout
    FROM conciliation l
    JOIN hotel_statement c ON c.id = l.hotel_statement_id
    JOIN payment_order o ON o.id = l.payment_order_id
    JOIN hotel_supplier s ON s.id = c.supplier_id
)
WHERE recorded_status_id IN (3, 5) AND replayed_status_id <> recorded_status_id
