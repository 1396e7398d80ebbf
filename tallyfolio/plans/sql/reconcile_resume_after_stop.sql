-- Per claim, its given ledger rows and the row that one uninterrupted run would add.
SELECT c.id AS hotel_statement_id,
    (SELECT count(*) FROM conciliation l WHERE l.hotel_statement_id = c.id) AS earlier_rows,
    CAST(n.id IS NOT NULL AS BIGINT) AS new_rows,
    n.status_id, n.payment_order_id, n.conciliated_amount, n.adjustment_amount
FROM hotel_statement c
LEFT JOIN ${reconcile_claims} n ON n.hotel_statement_id = c.id
