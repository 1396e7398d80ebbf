-- Weekly payables, from the lowest-id payment of each order.
SELECT o.supplier_id, o.total_cost_currency AS currency, CAST(date_trunc('week', l.created) AS DATE) AS week_start,
    count(*) AS order_count, CAST(coalesce(sum(l.conciliated_amount), 0) AS DECIMAL(20, 2)) AS payable,
    CAST(coalesce(sum(l.adjustment_amount), 0) AS DECIMAL(20, 2)) AS adjustment
FROM (
    FROM conciliation WHERE status_id = 5 AND created IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY payment_order_id)
) l
JOIN payment_order o ON o.id = l.payment_order_id
GROUP BY 1, 2, 3
