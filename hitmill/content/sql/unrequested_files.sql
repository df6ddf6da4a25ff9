WITH current_files AS (
    SELECT *
    FROM site_files
    QUALIFY row_number() OVER (
        PARTITION BY path
        ORDER BY published_at DESC, size_bytes DESC NULLS LAST, media_type DESC NULLS LAST) = 1
)
SELECT path, make_timestamp(epoch_us(published_at)) AS published_at, size_bytes, media_type,
       count(line_id) AS other_requests
FROM current_files LEFT JOIN lines USING (path)
WHERE size_bytes IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (status IN (200, 206, 304)) = 0
