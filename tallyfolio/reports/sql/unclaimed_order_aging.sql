-- The unclaimed orders by supplier, currency and age.
SELECT supplier_id, total_cost_currency AS currency,
    CASE
        WHEN checkout IS NULL THEN 'UNKNOWN'
        WHEN checkout > TIMESTAMP '2025-01-01' THEN 'FUTURE'
        WHEN checkout >= DATE '2025-01-01' - 30 THEN 'DAYS_0_30'
        WHEN checkout >= DATE '2025-01-01' - 90 THEN 'DAYS_31_90'
        WHEN checkout >= DATE '2025-01-01' - 180 THEN 'DAYS_91_180'
        ELSE 'OVER_180'
    END AS age_band,
    count(*) AS order_count, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(20, 2)) AS total_cost
FROM ${unclaimed_orders}
GROUP BY 1, 2, 3
