-- The exact statistics of every column of a table named profiled.
SELECT column_name, unnest(figures)
FROM (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        min_value: if(
            typeof(min(COLUMNS(*))) LIKE 'TIMESTAMP%',
            strftime(TRY_CAST(min(COLUMNS(*))::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'),
            min(COLUMNS(*))::VARCHAR),
        max_value: if(
            typeof(max(COLUMNS(*))) LIKE 'TIMESTAMP%',
            strftime(TRY_CAST(max(COLUMNS(*))::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'),
            max(COLUMNS(*))::VARCHAR)
    } AS '\0'
    FROM profiled
) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
