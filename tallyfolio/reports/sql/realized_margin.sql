-- Expected and realized margin by country, currency and month of checkout.
SELECT s.country, o.total_cost_currency AS currency, CAST(date_trunc('month', o.checkout) AS DATE) AS month,
    count(*) AS order_count, CAST(sum(o.total_amount) AS DECIMAL(20, 2)) AS sales,
    CAST(sum(o.total_amount - o.total_cost) AS DECIMAL(20, 2)) AS expected_margin,
    CAST(sum(o.total_amount - l.conciliated_amount) AS DECIMAL(20, 2)) AS realized_margin,
    count(*) FILTER (l.conciliated_amount > o.total_amount) AS loss_orders
FROM payment_order o
JOIN (
    FROM conciliation WHERE status_id = 5 QUALIFY id = min(id) OVER (PARTITION BY payment_order_id)
) l ON l.payment_order_id = o.id
LEFT JOIN hotel_supplier s ON s.id = o.supplier_id
WHERE l.conciliated_amount + o.total_amount + o.total_cost IS NOT NULL AND o.checkout IS NOT NULL
    AND o.total_amount_currency = o.total_cost_currency
GROUP BY 1, 2, 3
