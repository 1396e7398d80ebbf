-- The old claims and orders whose status the ledger would not reproduce.
WITH mentions AS (
    SELECT 'legacy_hotel_statement' AS table_name, r.id, trim(r.status, ' ') AS old_status,
        l.id AS ledger_id, trim(l.status, ' ') AS recorded
    FROM legacy_hotel_statement r LEFT JOIN legacy_conciliation l ON l.hotel_statement_id = r.id
    UNION ALL
    SELECT 'legacy_payment_order', r.id, trim(r.status, ' '), l.id, trim(l.status, ' ')
    FROM legacy_payment_order r LEFT JOIN legacy_conciliation l ON l.payment_order_id = r.id
)
SELECT table_name, id, old_status,
    coalesce(first(name ORDER BY ledger_id DESC) FILTER (name IS NOT NULL), 'PENDING') AS ledger_status,
    CASE
        WHEN old_status IS DISTINCT FROM 'PENDING' AND count(ledger_id) = 0 THEN 'REOPENED'
        WHEN old_status = 'PENDING' AND count(ledger_id) > 0 THEN 'CLOSED'
        WHEN old_status IS DISTINCT FROM ledger_status THEN 'RELABELLED'
    END AS effect
FROM mentions LEFT JOIN ${outcome_names} ON name = recorded
GROUP BY table_name, id, old_status
HAVING effect IS NOT NULL
