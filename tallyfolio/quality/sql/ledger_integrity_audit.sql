-- Each ledger row with each problem that it has.
SELECT conciliation_id, problem, hotel_statement_id, payment_order_id
FROM (
    SELECT l.id AS conciliation_id, l.hotel_statement_id, l.payment_order_id,
        c.id IS NULL AS NO_CLAIM,
        l.payment_order_id IS NOT NULL AND o.id IS NULL AS UNKNOWN_ORDER,
        coalesce(l.status_id, 0) NOT BETWEEN 1 AND 5 AS NO_OUTCOME,
        l.hotel_statement_id IS NOT NULL
            AND l.id > min(l.id) OVER (PARTITION BY l.hotel_statement_id) AS DECIDED_TWICE,
        l.status_id = 5 AND l.payment_order_id IS NOT NULL
            AND l.id > min(l.id) OVER (PARTITION BY l.payment_order_id, l.status_id) AS PAID_TWICE,
        l.status_id = 5 AND o.id IS NOT NULL
            AND (l.conciliated_amount + l.adjustment_amount = o.total_cost) IS NOT TRUE AS UNBALANCED
    FROM conciliation l
    LEFT JOIN hotel_statement c ON c.id = l.hotel_statement_id
    LEFT JOIN payment_order o ON o.id = l.payment_order_id
) UNPIVOT (found FOR problem IN (NO_CLAIM, UNKNOWN_ORDER, NO_OUTCOME, DECIDED_TWICE, PAID_TWICE, UNBALANCED))
WHERE found
