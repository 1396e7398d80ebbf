-- The suppliers and four-week periods with at least 5 decisions and 40 percent refused.
SELECT supplier_id, period_start, count(*) AS decisions, count(*) FILTER (status_id IN (2, 3, 4)) AS refused
FROM (
    SELECT c.supplier_id, l.status_id,
        CAST(date_trunc('week', l.created) AS DATE) - unnest([0, 7, 14, 21]) AS period_start
    FROM conciliation l JOIN hotel_statement c ON c.id = l.hotel_statement_id
    WHERE l.status_id BETWEEN 1 AND 5 AND l.created IS NOT NULL AND c.supplier_id IS NOT NULL
)
GROUP BY 1, 2 HAVING decisions >= 5 AND refused * 5 >= decisions * 2
