SELECT extension, len(sizes) AS replies, list_sum(sizes)::DOUBLE / replies AS mean_size,
       sizes[(50 * replies + 99) // 100] AS p50, sizes[(90 * replies + 99) // 100] AS p90,
       sizes[(99 * replies + 99) // 100] AS p99, sizes[-1] AS max_size
FROM (
    SELECT lower(regexp_extract(path, '\.([A-Za-z0-9]{1,5})$', 1)) AS extension,
           list(size ORDER BY size) AS sizes
    FROM lines
    WHERE status = 200 AND path IS NOT NULL AND size IS NOT NULL
    GROUP BY extension
)
