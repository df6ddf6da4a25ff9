SELECT country, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       sum(strlen(value))::BIGINT AS text_bytes
FROM country_lines
GROUP BY country
