SELECT country, host, requests FROM ranked_hosts
