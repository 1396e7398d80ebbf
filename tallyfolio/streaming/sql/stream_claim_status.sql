-- Each claim's current and first outcome.
SELECT hotel_statement_id, id AS conciliation_id, status, arg_min(status, id) OVER claim AS first_status,
    payment_order_id, modified, count(*) OVER claim AS decisions
FROM ${ledger_with_status} WHERE hotel_statement_id IS NOT NULL
WINDOW claim AS (PARTITION BY hotel_statement_id)
QUALIFY id = max(id) OVER claim
