-- The rows that a run appends to the ledger, numbered in claim order.
SELECT (SELECT greatest(max(id), 0) FROM conciliation) + row_number() OVER (ORDER BY hotel_statement_id) AS id,
    hotel_statement_id, unnest(${settlement_columns}), status_id, run_time AS created, run_time AS modified
FROM ${run_decisions}
