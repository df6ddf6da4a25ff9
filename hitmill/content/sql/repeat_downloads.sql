WITH versions AS (
    SELECT path, epoch_us(published_at) AS published_us, max(size_bytes) AS size_bytes
    FROM site_files
    GROUP BY ALL
),
matched AS MATERIALIZED (
    SELECT l.path, host, size, published_us, size_bytes
    FROM timed_lines AS l
    ASOF JOIN versions AS v ON l.path = v.path AND second * 1000000 >= published_us
    WHERE method = 'GET' AND status = 200 AND host <> ''
)
SELECT path, count(*) AS downloads, count(*) FILTER (turn > 1) AS repeats,
       coalesce(sum(size_bytes) FILTER (turn > 1), 0)::BIGINT AS wasted_bytes,
       repeats / downloads * 100 AS repeat_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY path, published_us, host) AS turn
    FROM matched
    WHERE size >= size_bytes
)
GROUP BY path
