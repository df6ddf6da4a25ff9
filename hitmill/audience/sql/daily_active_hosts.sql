WITH active AS (
    SELECT DISTINCT country, host, log_date AS seen,
           min(log_date) OVER (PARTITION BY country, host) AS first_seen
    FROM timed_country_lines
)
SELECT c.country, log_date,
       count(host) FILTER (seen = log_date) AS active_hosts,
       count(host) FILTER (first_seen = log_date) AS new_hosts,
       count(DISTINCT host) FILTER (seen > log_date - 7) AS hosts_7d,
       count(DISTINCT host) AS hosts_28d
FROM (SELECT country, log_date FROM countries, log_dates) AS c
LEFT JOIN active AS a ON a.country = c.country AND seen BETWEEN log_date - 27 AND log_date
GROUP BY ALL
