-- Every claim's status after new claims are admitted and everything outstanding is decided.
WITH grown AS (
    SELECT id, record_locator, supplier_id, amount, currency, false AS is_new FROM hotel_statement
    UNION ALL
    SELECT hotel_statement_id, record_locator, supplier_id, amount, currency, true
    FROM ${admit_new_claims} WHERE verdict = 'ADMITTED'
), added AS (
    WITH hotel_statement AS (FROM grown) FROM ${reconcile_claims}
), latest AS (
    FROM (FROM conciliation UNION ALL BY NAME FROM added) JOIN ${outcome_names} ON code = status_id
    QUALIFY row_number() OVER (PARTITION BY hotel_statement_id ORDER BY id DESC) = 1
)
SELECT c.id AS hotel_statement_id, c.is_new, c.id IN (SELECT hotel_statement_id FROM added) AS decided_now,
    coalesce(l.name, 'PENDING') AS status, l.payment_order_id, l.adjustment_amount
FROM grown c LEFT JOIN latest l ON l.hotel_statement_id = c.id
