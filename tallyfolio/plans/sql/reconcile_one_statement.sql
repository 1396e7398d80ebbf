-- The ledger rows of the sound statement with the most pending claims, decided on its own.
WITH sound AS ${sound_statement_claims}, decided AS (
    SELECT *, if(bool_or(alone = 5) OVER earlier, 4, alone) AS status_id
    FROM sound
    WHERE statement_locator = (SELECT statement_locator FROM sound GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    WINDOW earlier AS (
        PARTITION BY order_id ORDER BY hotel_statement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT (SELECT greatest(max(id), 0) FROM legacy_conciliation)
        + row_number() OVER (ORDER BY hotel_statement_id) AS id,
    hotel_statement_id, statement_locator, unnest(${settlement_columns}),
    name AS status, run_time AS created, run_time AS modified
FROM decided JOIN ${outcome_names} ON code = status_id
