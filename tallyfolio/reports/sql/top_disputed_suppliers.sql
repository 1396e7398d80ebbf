-- The ten suppliers of each country with the most refused claims.
SELECT supplier_id, country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY refused DESC, supplier_id) AS INTEGER) AS place,
    decided, wrong_currency, error_tolerance, not_found, refused, refused / decided AS refused_share
FROM (
    SELECT c.supplier_id, s.country, count(*) AS decided, count(*) FILTER (status_id = 2) AS wrong_currency,
        count(*) FILTER (status_id = 3) AS error_tolerance, count(*) FILTER (status_id = 4) AS not_found,
        wrong_currency + error_tolerance + not_found AS refused
    FROM (
        FROM conciliation WHERE status_id BETWEEN 1 AND 5 QUALIFY id = max(id) OVER (PARTITION BY hotel_statement_id)
    ) l
    JOIN hotel_statement c ON c.id = l.hotel_statement_id
    JOIN hotel_supplier s ON s.id = c.supplier_id
    GROUP BY 1, 2
)
WHERE refused > 0
QUALIFY place <= 10
