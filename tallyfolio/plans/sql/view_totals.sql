-- What the three status views show, per status and currency.
SELECT view_name, status, currency, count(*) AS row_count, count(DISTINCT id) AS id_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS amount_total, max(modified) AS last_modified
FROM (
    SELECT 'claims_with_status' AS view_name, id, status, amount, currency, modified FROM ${claims_with_status}
    UNION ALL
    SELECT 'orders_with_status', id, status, total_cost, total_cost_currency, modified FROM ${orders_with_status}
    UNION ALL
    SELECT 'ledger_with_status', id, status, conciliated_amount, conciliated_amount_currency, modified
    FROM ${ledger_with_status}
)
GROUP BY view_name, status, currency
