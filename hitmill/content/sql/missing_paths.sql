WITH versions AS (
    SELECT path, epoch_us(published_at) AS published_us, max(size_bytes) AS size_bytes
    FROM site_files
    GROUP BY ALL
)
SELECT l.path, count(*) AS requests, count(DISTINCT nullif(host, '')) AS hosts,
       min(instant) AS first_seen, max(instant) AS last_seen,
       count(*) - count(published_us) AS while_unpublished,
       count(published_us) - count(size_bytes) AS while_removed,
       count(size_bytes) AS while_present
FROM timed_lines AS l
ASOF LEFT JOIN versions AS v ON l.path = v.path AND second * 1000000 >= published_us
WHERE status = 404 AND l.path IS NOT NULL
GROUP BY l.path
