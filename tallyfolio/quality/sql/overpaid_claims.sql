-- The accepted over-claims that reach a tolerance, ranked per supplier and currency.
SELECT *, row_number() OVER (PARTITION BY supplier_id, currency ORDER BY excess DESC, conciliation_id) AS excess_rank
FROM (
    SELECT l.id AS conciliation_id, l.hotel_statement_id, c.supplier_id, l.conciliated_amount_currency AS currency,
        l.conciliated_amount, abs(l.adjustment_amount) AS excess
    FROM conciliation l
    JOIN hotel_statement c ON c.id = l.hotel_statement_id
    JOIN hotel_supplier s ON s.id = c.supplier_id
    WHERE l.status_id = 5 AND l.adjustment_amount < 0 AND l.conciliated_amount IS NOT NULL
        AND (excess >= s.conciliation_tolerance_max
            OR CAST(excess AS DECIMAL(20, 2)) * 100
                >= CAST(s.conciliation_tolerance_perc AS DECIMAL(20, 2)) * abs(l.conciliated_amount))
)
