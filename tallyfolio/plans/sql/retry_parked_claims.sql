-- Parked claims whose outcome changes when they are decided again.
SELECT hotel_statement_id, old_status_id, status_id, unnest(${settlement_columns})
FROM ${claims_judged}
JOIN (
    SELECT hotel_statement_id, status_id AS old_status_id FROM conciliation
    QUALIFY row_number() OVER (PARTITION BY hotel_statement_id ORDER BY id DESC) = 1
) USING (hotel_statement_id)
WHERE old_status_id IN (1, 4) AND status_id <> old_status_id
