-- Every ledger row with its code after the backfill and what that rests on.
WITH asked AS (
    SELECT l.id, l.created AS run_time, c.amount, c.currency, s.conciliation_tolerance_perc,
        s.conciliation_tolerance_max, (
            SELECT min(o.id) FROM payment_order o
            WHERE o.supplier_id = c.supplier_id AND o.record_locator = c.record_locator
                AND (o.created IS NULL OR o.created <= l.created)
                AND NOT EXISTS (
                    FROM conciliation p WHERE p.payment_order_id = o.id AND p.id < l.id AND p.adjustment_amount NOTNULL
                )
        ) AS order_id
    FROM conciliation l
    JOIN hotel_statement c ON c.id = l.hotel_statement_id
    JOIN hotel_supplier s ON s.id = c.supplier_id
    WHERE l.status_id IS NULL AND l.created IS NOT NULL
), replayed AS (
    SELECT id, ${outcome_rule} AS code
    FROM (SELECT a.*, total_cost, total_cost_currency, checkout FROM asked a LEFT JOIN payment_order o ON o.id = order_id)
), shown AS (
    SELECT *, CASE WHEN adjustment_amount NOTNULL THEN 5 WHEN payment_order_id NOTNULL THEN 3 END AS by_columns
    FROM conciliation
)
SELECT id, hotel_statement_id, payment_order_id, modified, coalesce(shown.status_id, by_columns, code) AS status_id, CASE
    WHEN shown.status_id NOTNULL THEN 'KEPT'
    WHEN by_columns NOTNULL THEN 'COLUMNS'
    WHEN code NOTNULL THEN 'REPLAY'
    ELSE 'UNKNOWN'
END AS basis
FROM shown LEFT JOIN (FROM replayed WHERE code IN (1, 2, 4)) USING (id)
