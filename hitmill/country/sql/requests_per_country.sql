SELECT country, position, count(line_id) AS requests
FROM countries LEFT JOIN country_lines USING (country)
GROUP BY ALL
