WITH filed AS (
    SELECT path, size, string_split(path, '/') AS parts, unnest(range(len(parts) - 1)) AS depth
    FROM lines
    WHERE path IS NOT NULL
)
SELECT array_to_string(parts[1:depth + 1], '/') || '/' AS directory, depth::INTEGER AS depth,
       count(*) AS requests, count(DISTINCT path) AS paths,
       coalesce(sum(size), 0)::BIGINT AS total_size,
       total_size / (SELECT nullif(sum(size), 0) FROM filed WHERE depth = 0) * 100 AS pct
FROM filed
GROUP BY directory, depth
