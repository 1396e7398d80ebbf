-- Every dump line with its typed values and its verdict.
WITH typed AS (
    SELECT table_name, line_no,
        (table_name, line_no) IN (SELECT (table_name, line_no) FROM ${domain_violations}) AS bad,
        TRY_CAST(COLUMNS('^(id|supplier_id)$') AS BIGINT),
        TRY_CAST(regexp_extract(COLUMNS('amount$|cost$|tolerance'), '-?\d+(\.\d{1,3})?') AS DECIMAL(10, 2)),
        TRY_CAST(trim(COLUMNS('^check|created|modified'), ' ') AS TIMESTAMP),
        rtrim(nullif(COLUMNS('locator$|currency$|status'), ''), ' ')
    FROM ${dump_lines}
), keyed AS (
    SELECT *, CASE
        WHEN bad THEN 'BAD_VALUE'
        WHEN id IS NULL THEN 'NULL_ID'
        WHEN row_number() OVER (PARTITION BY table_name, bad, id ORDER BY line_no) > 1 THEN 'REPEATED_ID'
    END AS fault
    FROM typed
)
SELECT *, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN supplier_id IS NOT NULL
        AND supplier_id NOT IN (SELECT id FROM keyed WHERE table_name = 'import_supplier' AND fault IS NULL)
        THEN 'UNKNOWN_SUPPLIER'
    ELSE 'LOADED'
END AS verdict
FROM keyed
