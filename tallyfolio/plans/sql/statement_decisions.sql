-- The outcomes of a statement run: a claim after the one that took its order finds nothing.
SELECT *, if(bool_or(alone = 5) OVER earlier, 4, alone) AS status_id
FROM ${sound_statement_claims}
WINDOW earlier AS (
    PARTITION BY order_id ORDER BY statement_locator, hotel_statement_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
