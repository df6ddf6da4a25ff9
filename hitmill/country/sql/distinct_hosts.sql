SELECT DISTINCT country, host FROM country_lines
