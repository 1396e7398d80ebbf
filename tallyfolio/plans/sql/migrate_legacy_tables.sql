-- What the migration makes of each old row.
SELECT table_name, id,
    CASE
        WHEN record_locator <> upper(record_locator) THEN 'NOT_UPPER_CASE'
        WHEN count(record_locator) OVER (PARTITION BY table_name, record_locator) > 1 THEN 'REPEATED_LOCATOR'
        ELSE 'MIGRATED'
    END AS verdict,
    record_locator, CAST(NULL AS INTEGER) AS status_id
FROM ${legacy_locators}
UNION ALL
SELECT 'legacy_conciliation', id, 'MIGRATED', NULL, code
FROM legacy_conciliation LEFT JOIN ${outcome_names} ON name = trim(status, ' ')
