SELECT *,
       avg(requests) OVER (by_date ROWS 6 PRECEDING) AS avg_requests_7d,
       100 * (requests - lag(requests, 7) OVER by_date)
           / nullif(lag(requests, 7) OVER by_date, 0) AS week_change_pct
FROM (
    SELECT country, log_date, count(line_id) AS requests, count(DISTINCT host) AS hosts,
           coalesce(sum(size), 0)::BIGINT AS total_size
    FROM (SELECT country, log_date FROM countries, log_dates)
    LEFT JOIN timed_country_lines USING (country, log_date)
    GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY country ORDER BY log_date)
