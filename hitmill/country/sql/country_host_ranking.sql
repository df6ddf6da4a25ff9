SELECT country, count(host) AS hosts,
       coalesce(list(host ORDER BY rank) FILTER (rank <= 9), []) AS top_hosts
FROM countries LEFT JOIN ranked_hosts USING (country)
GROUP BY country
