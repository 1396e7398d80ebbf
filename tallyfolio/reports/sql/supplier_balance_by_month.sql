-- Each supplier's monthly running account.
WITH counted AS (
    FROM hotel_statement WHERE supplier_id IS NOT NULL AND amount IS NOT NULL AND created IS NOT NULL
), entries AS (
    SELECT supplier_id, currency, created AS booked, amount AS debit, 0 AS credit FROM counted
    UNION ALL
    SELECT c.supplier_id, c.currency, min(l.created), 0, c.amount
    FROM counted c JOIN conciliation l ON l.hotel_statement_id = c.id
    WHERE l.status_id = 5 AND l.created IS NOT NULL
    GROUP BY c.id, c.supplier_id, c.currency, c.amount
), monthly AS (
    SELECT supplier_id, currency, CAST(date_trunc('month', booked) AS DATE) AS month,
        CAST(sum(debit) AS DECIMAL(20, 2)) AS claimed, CAST(sum(credit) AS DECIMAL(20, 2)) AS accepted
    FROM entries GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(claimed - accepted) OVER account AS DECIMAL(20, 2)) AS open_balance
FROM monthly WINDOW account AS (PARTITION BY supplier_id, currency ORDER BY month)
