-- The pending claims that hold their statement back.
SELECT hotel_statement_id, statement_locator,
    if(known_supplier IS NULL, 'NO_SUPPLIER', 'SEVERAL_ORDERS') AS reason, order_count
FROM ${statement_lookups} WHERE known_supplier IS NULL OR order_count > 1
