SELECT country, host, requests FROM ranked_hosts WHERE rank = 1
