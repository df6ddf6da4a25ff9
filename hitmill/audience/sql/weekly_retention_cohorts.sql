WITH histories AS (
    SELECT country, host, min(week_start) AS cohort_week, list(DISTINCT week_start) AS seen
    FROM timed_country_lines
    GROUP BY ALL
),
followed AS (
    SELECT *,
           unnest(generate_series(0, (last_week - cohort_week) // 7))::INTEGER AS weeks_later
    FROM histories, (SELECT max(week_start) AS last_week FROM timed_lines)
)
SELECT country, cohort_week, weeks_later, count(*) AS cohort_hosts,
       count(*) FILTER (list_contains(seen, cohort_week + 7 * weeks_later)) AS active_hosts,
       active_hosts / cohort_hosts * 100 AS pct
FROM followed
GROUP BY country, cohort_week, weeks_later
