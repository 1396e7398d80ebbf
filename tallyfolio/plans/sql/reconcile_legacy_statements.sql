-- The rows that a statement run appends to the old ledger.
SELECT (SELECT greatest(max(id), 0) FROM legacy_conciliation)
        + row_number() OVER (ORDER BY hotel_statement_id) AS id,
    hotel_statement_id, statement_locator, unnest(${settlement_columns}),
    name AS status, run_time AS created, run_time AS modified
FROM ${statement_decisions} JOIN ${outcome_names} ON code = status_id
