WITH corrected AS (
    SELECT *
    FROM line_fields
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY archived, received_us DESC, value DESC) = 1
),
recounted AS (
    SELECT country, log_date, count(*) AS requests, count(DISTINCT host) AS hosts
    FROM corrected JOIN countries ON ends_with(host, suffix) AND host <> ''
    WHERE log_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, log_date, requests, hosts, count(line_id) AS requests_before
FROM recounted LEFT JOIN timed_country_lines USING (country, log_date)
GROUP BY ALL
