-- The claims opened, closed and waiting on each calendar day.
WITH spans AS (
    SELECT CAST(c.created AS DATE) AS opened_on,
        if(min(l.created) IS NULL, NULL, CAST(greatest(min(l.created), c.created) AS DATE)) AS closed_on
    FROM hotel_statement c LEFT JOIN conciliation l ON l.hotel_statement_id = c.id
    WHERE c.created IS NOT NULL
    GROUP BY c.id, c.created
), calendar AS (
    SELECT CAST(unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY)) AS DATE)
        AS day
    FROM spans
)
SELECT day,
    (SELECT count(*) FROM spans WHERE opened_on = day) AS opened,
    (SELECT count(*) FROM spans WHERE closed_on = day) AS closed,
    (SELECT count(*) FROM spans WHERE opened_on <= day AND day < coalesce(closed_on, DATE 'infinity')) AS backlog,
    (SELECT avg(closed_on - opened_on) FROM spans WHERE closed_on = day) AS mean_wait_days
FROM calendar
