WITH cells AS (
    SELECT country, weekday::INTEGER AS weekday, local_hour::INTEGER AS local_hour
    FROM countries, range(1, 8) AS w(weekday), range(24) AS h(local_hour)
    WHERE utc_offset_minutes IS NOT NULL
),
local_lines AS (
    SELECT country, host, instant + to_minutes(utc_offset_minutes) AS local_time,
           isodow(local_time) AS weekday, hour(local_time) AS local_hour
    FROM timed_country_lines
)
SELECT country, weekday, local_hour, count(host) AS requests, count(DISTINCT host) AS hosts,
       count(host) / nullif(sum(count(host)) OVER (PARTITION BY country), 0) * 100 AS pct
FROM cells LEFT JOIN local_lines USING (country, weekday, local_hour)
GROUP BY country, weekday, local_hour
