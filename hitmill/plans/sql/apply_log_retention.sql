SELECT log_date, coalesce(path, '') AS path,
       IF((SELECT max(log_date) FROM timed_lines) - log_date >= 28, 'summary', 'detail') AS tier,
       count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
       coalesce(sum(size), 0)::BIGINT AS total_size
FROM timed_lines
GROUP BY 1, 2
