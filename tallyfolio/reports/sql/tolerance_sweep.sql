-- What the next run would accept under each percentage, one-sided and two-sided.
WITH trials AS (
    SELECT total_cost_currency, amount, total_cost - amount AS gap, two_sided,
        CAST(percentage AS DECIMAL(10, 2)) AS tolerance_perc,
        CAST(if(two_sided, abs(gap), gap) AS DECIMAL(20, 2)) AS tested_gap,
        CAST(if(two_sided, abs(amount), amount) AS DECIMAL(20, 2)) AS base,
        tested_gap * 100 < tolerance_perc * base AND tested_gap < conciliation_tolerance_max AS passes
    FROM (SELECT *, unnest([false, true]) AS two_sided FROM (
        SELECT *, unnest([0.5, 1, 2, 5, 10, 20]) AS percentage FROM ${run_decisions} WHERE status_id IN (3, 5)
    ))
)
SELECT total_cost_currency AS currency, tolerance_perc, two_sided, count(*) AS tested,
    count(*) FILTER (passes) AS accepted,
    CAST(coalesce(sum(amount) FILTER (passes), 0) AS DECIMAL(20, 2)) AS accepted_amount,
    CAST(coalesce(sum(gap) FILTER (passes), 0) AS DECIMAL(20, 2)) AS adjustment_total
FROM trials GROUP BY 1, 2, 3
