SELECT country, host, 23 - hour AS row_index, hour, min(day) AS min_day,
       list(requests ORDER BY day) AS counts
FROM busiest_cells
GROUP BY country, host, hour
