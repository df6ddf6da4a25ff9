SELECT country, sum(requests)::BIGINT AS requests FROM ranked_hosts WHERE rank <= 9 GROUP BY ALL
