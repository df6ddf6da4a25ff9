SELECT log_file,
       count(*) AS lines,
       count(*) FILTER (value = '') AS empty_lines,
       count(*) FILTER (host = '') AS no_host,
       count(*) FILTER (second IS NULL) AS untimed,
       count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (bytes IS NULL) AS no_bytes,
       count(*) - count(DISTINCT value) AS repeated_lines,
       count(*) FILTER (latest_before - second > 300) AS late_lines,
       min(instant) AS first_instant,
       max(instant) AS last_instant
FROM (
    SELECT *,
           max(second) OVER (PARTITION BY log_file ORDER BY line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM lines
)
GROUP BY log_file
