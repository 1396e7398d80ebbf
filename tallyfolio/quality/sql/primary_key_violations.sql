-- The dump lines whose id is missing or repeated.
SELECT table_name, line_no, 'REPEATED_ID' AS problem, id, count(*) OVER (PARTITION BY table_name, id) AS copies
FROM (
    SELECT table_name, line_no, TRY_CAST(bare AS BIGINT) AS id
    FROM ${dump_values} WHERE column_name = 'id' AND problem IS NULL
)
QUALIFY copies > 1
UNION ALL
SELECT table_name, line_no, 'NULL_ID', NULL, NULL FROM ${dump_lines} WHERE coalesce(id, '') = ''
