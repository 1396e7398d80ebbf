-- The claims of the statements that are not skipped, each with the outcome that it would get alone.
SELECT *, ${outcome_rule} AS alone
FROM ${statement_lookups}
QUALIFY bool_and(known_supplier IS NOT NULL AND order_count <= 1) OVER (PARTITION BY statement_locator)
