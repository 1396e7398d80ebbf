-- Each decision of a statement run with the order that it was compared with.
SELECT hotel_statement_id, d.statement_locator, c.supplier_id, c.record_locator,
    if(status_id = 4, NULL, order_id) AS payment_order_id, label
FROM ${statement_decisions} d
JOIN legacy_hotel_statement c ON c.id = hotel_statement_id
JOIN ${outcome_names} ON code = status_id
