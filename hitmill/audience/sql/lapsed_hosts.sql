SELECT country, host,
       row_number() OVER (PARTITION BY country ORDER BY requests DESC, host) AS rank,
       requests, active_days, last_date, days_away
FROM (
    SELECT country, host, count(*) AS requests, count(DISTINCT log_date) AS active_days,
           max(log_date) AS last_date,
           ((SELECT max(log_date) FROM timed_lines) - max(log_date))::INTEGER AS days_away
    FROM timed_country_lines
    GROUP BY country, host
)
WHERE active_days >= 3 AND days_away >= 14
