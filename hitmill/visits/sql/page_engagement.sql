SELECT page, count(*) AS views, count(*) FILTER (place = 1) AS entries,
       count(*) FILTER (next_second IS NULL) AS exits,
       count(*) FILTER (place = 1 AND next_second IS NULL) AS bounces,
       sum(next_second - second) / nullif(count(next_second), 0) AS mean_dwell_seconds
FROM visit_views
GROUP BY page
