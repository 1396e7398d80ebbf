-- The ledger with outcome names.
SELECT id, hotel_statement_id, payment_order_id, conciliated_amount, conciliated_amount_currency,
    adjustment_amount, adjustment_amount_currency, name AS status, created, modified
FROM conciliation JOIN ${outcome_names} ON code = status_id
