SELECT country, list(host ORDER BY rank) AS top_hosts FROM ranked_hosts WHERE rank <= 9 GROUP BY ALL
