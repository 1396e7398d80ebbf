-- The next run's claims with all that the rules look at, and their outcomes.
SELECT hotel_statement_id, supplier_id, record_locator, amount, currency,
    conciliation_tolerance_perc AS tolerance_perc, conciliation_tolerance_max AS tolerance_max,
    order_id AS payment_order_id, total_cost, total_cost_currency, checkout, status_id
FROM ${run_decisions}
