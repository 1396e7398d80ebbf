-- The accepted and the undecided claims of suppliers that are not active.
SELECT supplier_id, currency, supplier_status, count(*) FILTER (accepted) AS accepted_claims,
    CAST(coalesce(sum(amount) FILTER (accepted), 0) AS DECIMAL(20, 2)) AS accepted_amount,
    count(*) FILTER (undecided) AS undecided_claims,
    CAST(coalesce(sum(amount) FILTER (undecided), 0) AS DECIMAL(20, 2)) AS undecided_amount
FROM (
    SELECT c.supplier_id, c.currency, c.amount, trim(s.status, ' ') AS supplier_status,
        EXISTS (FROM conciliation l WHERE l.hotel_statement_id = c.id AND l.status_id = 5) AS accepted,
        NOT EXISTS (FROM conciliation l WHERE l.hotel_statement_id = c.id) AS undecided
    FROM hotel_statement c JOIN hotel_supplier s ON s.id = c.supplier_id
)
WHERE supplier_status IS DISTINCT FROM 'ACTIVE' AND (accepted OR undecided)
GROUP BY 1, 2, 3
