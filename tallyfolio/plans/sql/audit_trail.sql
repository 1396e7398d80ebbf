-- Each decision of a run with the order that it was compared with.
SELECT hotel_statement_id, supplier_id, record_locator, order_id AS payment_order_id, label
FROM ${run_decisions} JOIN ${outcome_names} ON code = status_id
