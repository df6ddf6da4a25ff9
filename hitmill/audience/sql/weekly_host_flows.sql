WITH weeks AS (SELECT DISTINCT date_trunc('week', log_date)::DATE AS week_start FROM log_dates),
histories AS (
    SELECT country, host, list(DISTINCT week_start) AS seen FROM timed_country_lines GROUP BY ALL
),
standings AS (
    SELECT country, week_start, list_contains(seen, week_start) AS is_here,
           list_contains(seen, week_start - 7) AS was_here, list_min(seen) = week_start AS is_new
    FROM (SELECT country, week_start FROM countries, weeks) LEFT JOIN histories USING (country)
)
SELECT country, week_start,
       count(*) FILTER (is_here) AS active_hosts,
       count(*) FILTER (is_new) AS new_hosts,
       count(*) FILTER (is_here AND was_here) AS kept_hosts,
       count(*) FILTER (is_here AND NOT was_here AND NOT is_new) AS regained_hosts,
       count(*) FILTER (was_here AND NOT is_here) AS lost_hosts
FROM standings
GROUP BY ALL
