WITH waits AS (
    SELECT country, len(dates) > 1 AS came_back,
           (coalesce(dates[2], (SELECT max(log_date) FROM timed_lines)) - dates[1])::INTEGER
               AS wait_days
    FROM (
        SELECT country, host, list_sort(list(DISTINCT log_date)) AS dates
        FROM timed_country_lines
        GROUP BY ALL
    )
),
steps AS (
    SELECT country, wait_days,
           sum(count(*)) OVER (PARTITION BY country ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS returned, count(*) FILTER (NOT came_back) AS censored
    FROM waits
    GROUP BY country, wait_days
)
SELECT *,
       product(1 - returned / at_risk) OVER (PARTITION BY country ORDER BY wait_days) AS still_away
FROM steps
