-- Each supplier's claims, cut wherever more than 30 minutes pass between two of them.
WITH paused AS (
    SELECT *, created > lag(created) OVER (PARTITION BY supplier_id ORDER BY created) + INTERVAL 30 MINUTE AS fresh
    FROM hotel_statement WHERE supplier_id IS NOT NULL AND created IS NOT NULL
)
SELECT supplier_id, min(created) AS first_created, max(created) AS last_created, count(*) AS claim_count,
    min(id) AS first_claim_id
FROM (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY supplier_id ORDER BY created) AS batch FROM paused)
GROUP BY supplier_id, batch
