SELECT country, rank, host, requests FROM ranked_hosts WHERE rank <= 9
