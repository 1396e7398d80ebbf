-- Each undecided claim as decided by the first nightly run that sees it.
WITH nights AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) AS night
), seen AS (
    SELECT c.*, (SELECT min(night) FROM nights WHERE c.created IS NULL OR c.created <= night) AS run_time
    FROM hotel_statement c
    WHERE NOT EXISTS (FROM conciliation l WHERE l.hotel_statement_id = c.id)
), matched AS (
    SELECT c.id AS hotel_statement_id, c.amount, c.currency, c.run_time,
        s.conciliation_tolerance_perc, s.conciliation_tolerance_max,
        o.id AS order_id, o.total_cost, o.total_cost_currency, o.checkout
    FROM seen c
    JOIN hotel_supplier s ON s.id = c.supplier_id
    LEFT JOIN ${available_orders} o ON o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator
        AND coalesce(o.created, TIMESTAMP '-infinity') <= c.run_time
    WHERE c.run_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY o.id) = 1
)
SELECT (SELECT greatest(max(id), 0) FROM conciliation) + row_number() OVER (ORDER BY hotel_statement_id) AS id,
    hotel_statement_id, unnest(${settlement_columns}), status_id, run_time AS created, run_time AS modified
FROM (SELECT *, ${outcome_rule} AS status_id FROM matched)
