SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY requests DESC, network)::INTEGER AS rank,
       network, requests, hosts, requests / total * 100 AS pct, busiest_host
FROM (
    SELECT country, total, regexp_replace(host, '^[^.]*\.', '') AS network,
           sum(requests)::BIGINT AS requests, count(*) AS hosts, arg_min(host, rank) AS busiest_host
    FROM ranked_hosts
    GROUP BY ALL
)
QUALIFY rank <= 9
