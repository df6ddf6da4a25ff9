WITH versions AS (
    SELECT path, epoch_us(published_at) AS published_us, max(size_bytes) AS size_bytes
    FROM site_files
    GROUP BY ALL
)
SELECT l.path, count(size_bytes) AS transfers, count(*) FILTER (size < size_bytes) AS incomplete,
       coalesce(sum(size_bytes - size) FILTER (size < size_bytes), 0)::BIGINT AS missing_bytes,
       incomplete / transfers * 100 AS incomplete_pct
FROM timed_lines AS l
ASOF JOIN versions AS v ON l.path = v.path AND second * 1000000 >= published_us
WHERE method = 'GET' AND status = 200 AND size IS NOT NULL
GROUP BY l.path
HAVING transfers > 0
