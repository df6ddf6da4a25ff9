WITH favourites AS (
    SELECT host, first(page ORDER BY views DESC, page) AS top_page
    FROM (SELECT host, page, count(*) AS views FROM lines WHERE page IS NOT NULL GROUP BY ALL)
    GROUP BY host
)
SELECT host, count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
       coalesce(sum(size), 0)::BIGINT AS total_size, count(DISTINCT path) AS paths,
       count(DISTINCT log_date) AS active_days, min(instant) AS first_seen,
       max(instant) AS last_seen, top_page
FROM lines LEFT JOIN favourites USING (host)
WHERE host <> ''
GROUP BY host, top_page
