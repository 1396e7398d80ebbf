-- Each old locator with the side that it occurs on.
SELECT locator,
    CASE WHEN o.n IS NULL THEN 'CLAIMS_ONLY' WHEN c.n IS NULL THEN 'ORDERS_ONLY' ELSE 'BOTH' END AS side,
    coalesce(c.n, 0) AS claim_count, coalesce(o.n, 0) AS order_count
FROM (SELECT lower(record_locator) AS locator, count(*) AS n FROM legacy_hotel_statement GROUP BY 1) c
FULL JOIN (SELECT lower(record_locator) AS locator, count(*) AS n FROM legacy_payment_order GROUP BY 1) o
    USING (locator)
WHERE locator IS NOT NULL
