-- An expression: the outcome of a row that holds a claim, its order, its tolerances and a run_time.
CASE
    WHEN order_id IS NULL THEN 4
    WHEN checkout > run_time THEN 1
    WHEN total_cost_currency || repeat(' ', 3 - length(total_cost_currency))
        NOT LIKE currency || repeat(' ', 3 - length(currency)) THEN 2
    WHEN CAST(total_cost AS DECIMAL(20, 2)) * 100 - CAST(amount AS DECIMAL(20, 2)) * 100
            < CAST(conciliation_tolerance_perc AS DECIMAL(20, 2)) * amount
        AND total_cost - amount < conciliation_tolerance_max THEN 5
    ELSE 3
END
