WITH days AS (
    SELECT country, host, log_date, count(*) AS requests,
           count(*) FILTER (status BETWEEN 500 AND 599) > 0 AS met_failure
    FROM timed_country_lines
    GROUP BY ALL
),
followed AS (
    SELECT *, list_max([band FOR band IN [1, 4, 16, 64] IF band <= requests]) AS min_requests,
           EXISTS (FROM days AS later
                   WHERE later.host = d.host AND later.log_date - d.log_date BETWEEN 1 AND 7)
               AS came_back
    FROM days AS d
    WHERE log_date <= (SELECT max(log_date) - 7 FROM timed_lines)
)
SELECT country, min_requests, met_failure, count(*) AS host_days,
       count(*) FILTER (came_back) AS "returns", "returns" / host_days * 100 AS return_pct
FROM followed
GROUP BY country, min_requests, met_failure
