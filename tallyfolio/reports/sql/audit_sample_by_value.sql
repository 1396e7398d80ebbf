-- The payments hit by a hundred evenly spaced points in each currency's total.
WITH population AS (
    SELECT id AS conciliation_id, hotel_statement_id, conciliated_amount_currency AS currency, conciliated_amount,
        CAST(sum(conciliated_amount) OVER (PARTITION BY conciliated_amount_currency ORDER BY id) AS DECIMAL(20, 2))
            AS running_total
    FROM conciliation WHERE status_id = 5 AND conciliated_amount > 0
), points AS (
    SELECT currency, CAST(unnest(range(1, 200, 2)) AS INTEGER) * max(running_total) AS times_200
    FROM population GROUP BY currency
)
SELECT p.*, CAST(count(*) AS INTEGER) AS hits
FROM population p
JOIN points ON points.currency IS NOT DISTINCT FROM p.currency
    AND times_200 <= p.running_total * 200 AND times_200 > (p.running_total - p.conciliated_amount) * 200
GROUP BY ALL
