-- Where each statement stands after a statement run.
SELECT *, claim_count - accepted - disputed - parked - pending AS other,
    CASE WHEN accepted = claim_count THEN 'SETTLED' WHEN pending > 0 THEN 'BLOCKED' ELSE 'OPEN' END AS state
FROM (
    SELECT statement_locator, count(*) AS claim_count,
        count(*) FILTER (bare = 'CONCILIATED') AS accepted,
        count(*) FILTER (bare IN ('WRONG_CURRENCY', 'ERROR_TOLERANCE')) AS disputed,
        count(*) FILTER (bare IN ('CHECKOUT_PENDING', 'NOT_FOUND')) AS parked,
        count(*) FILTER (bare = 'PENDING') AS pending
    FROM (SELECT statement_locator, trim(status, ' ') AS bare FROM ${write_back_claim_status})
    WHERE statement_locator IS NOT NULL
    GROUP BY 1
)
