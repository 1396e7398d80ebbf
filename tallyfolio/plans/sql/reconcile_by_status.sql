-- The ledger rows of a run that takes pending claims singly and matches locators exactly.
WITH matched AS (
    SELECT c.id AS hotel_statement_id, c.amount, c.currency, TIMESTAMP '2025-01-01' AS run_time,
        s.conciliation_tolerance_perc, s.conciliation_tolerance_max,
        o.id AS order_id, o.total_cost, o.total_cost_currency, o.checkout
    FROM legacy_hotel_statement c
    JOIN hotel_supplier s ON s.id = c.supplier_id
    LEFT JOIN legacy_payment_order o ON o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator
        AND trim(o.status, ' ') = 'PENDING'
    WHERE trim(c.status, ' ') = 'PENDING'
    QUALIFY count(*) OVER (PARTITION BY c.id) = 1
), decided AS (
    SELECT *, if(bool_or(alone = 5) OVER earlier, 4, alone) AS status_id
    FROM (SELECT *, ${outcome_rule} AS alone FROM matched)
    WINDOW earlier AS (
        PARTITION BY order_id ORDER BY hotel_statement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT (SELECT greatest(max(id), 0) FROM legacy_conciliation)
        + row_number() OVER (ORDER BY hotel_statement_id) AS id,
    hotel_statement_id, unnest(${settlement_columns}), name AS status, run_time AS created, run_time AS modified
FROM decided JOIN ${outcome_names} ON code = status_id
