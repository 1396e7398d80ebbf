-- The ledger's control totals at four levels.
SELECT CASE grouping(currency, month, status_id)
        WHEN 0 THEN 'OUTCOME' WHEN 1 THEN 'MONTH' WHEN 3 THEN 'CURRENCY' ELSE 'ALL' END AS level,
    currency, month, status_id, count(*) AS decisions, count(DISTINCT hotel_statement_id) AS claims,
    CAST(if(grouping(currency) = 0, coalesce(sum(conciliated_amount), 0), NULL) AS DECIMAL(20, 2))
        AS conciliated_total,
    CAST(if(grouping(currency) = 0, coalesce(sum(adjustment_amount), 0), NULL) AS DECIMAL(20, 2))
        AS adjustment_total
FROM (
    SELECT *, conciliated_amount_currency AS currency, CAST(date_trunc('month', created) AS DATE) AS month
    FROM conciliation
)
GROUP BY ROLLUP (currency, month, status_id)
HAVING count(*) > 0
