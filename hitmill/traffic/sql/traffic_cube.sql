SELECT country, coalesce(m, 'all') AS log_month, coalesce(v, 'all') AS method_class,
       coalesce(s, 'all') AS status_class, count(*) AS requests, count(DISTINCT host) AS hosts,
       coalesce(sum(size), 0)::BIGINT AS total_size
FROM (
    SELECT *, strftime(log_date, '%Y-%m') AS m,
           CASE WHEN method IN ('GET', 'HEAD', 'POST') THEN method ELSE 'other' END AS v,
           CASE WHEN status BETWEEN 100 AND 599 THEN (status // 100) || 'xx' ELSE 'other' END AS s
    FROM timed_country_lines
)
GROUP BY country, CUBE (m, v, s)
