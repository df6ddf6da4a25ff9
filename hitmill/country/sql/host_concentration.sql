SELECT country, n AS hosts, total AS requests,
       count(*) FILTER (x = 1) AS single_request_hosts,
       min(rank) FILTER (2 * reached >= total)::BIGINT AS hosts_for_half,
       min(rank) FILTER (10 * reached >= 9 * total)::BIGINT AS hosts_for_90,
       sum((2 * (n + 1 - rank) - n - 1) * x)::DOUBLE / (n::DOUBLE * total) AS gini
FROM (
    SELECT country, rank, total, requests AS x, count(*) OVER (PARTITION BY country) AS n,
           sum(requests) OVER (PARTITION BY country ORDER BY rank) AS reached
    FROM ranked_hosts
)
GROUP BY country, n, total
