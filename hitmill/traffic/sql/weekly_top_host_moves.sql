WITH weekly AS (
    SELECT country, week_start, host, count(*) AS requests,
           row_number() OVER (PARTITION BY country, week_start ORDER BY count(*) DESC, host) AS rank
    FROM timed_country_lines
    GROUP BY country, week_start, host
)
SELECT w.country, w.week_start, w.rank::INTEGER AS rank, w.host, w.requests,
       p.rank AS previous_rank, coalesce(p.requests, 0) AS previous_requests
FROM weekly AS w
LEFT JOIN weekly AS p
    ON p.country = w.country AND p.host = w.host AND p.week_start = w.week_start - 7
WHERE w.rank <= 9
