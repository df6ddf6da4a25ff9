SELECT country, count(*) AS visits, count(DISTINCT host) AS hosts,
       sum(last_second - first_second) / count(*) AS mean_seconds,
       median(last_second - first_second) AS median_seconds,
       sum(page_views) / count(*) AS mean_page_views,
       count(*) FILTER (page_views = 1) / nullif(count(*) FILTER (page_views > 0), 0) * 100
           AS bounce_pct
FROM visits JOIN countries ON ends_with(host, suffix)
GROUP BY country
