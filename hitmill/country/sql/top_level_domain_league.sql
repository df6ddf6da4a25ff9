WITH named AS (
    SELECT host,
           regexp_replace(
               translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '\.$', '') AS name,
           CASE WHEN regexp_full_match(name, '[0-9.]+') THEN '(numeric)'
                WHEN regexp_matches(name, '\.[a-z]+$') THEN regexp_extract(name, '\.[a-z]+$')
                ELSE '(other)' END AS domain
    FROM lines
    WHERE host <> ''
)
SELECT domain,
       row_number() OVER (ORDER BY count(*) DESC, domain)::INTEGER AS rank,
       count(*) AS requests,
       count(DISTINCT host) AS hosts,
       count(*) FILTER (domain LIKE '.%' AND ends_with(host, domain)) AS literal_requests,
       count(*) / (SELECT count(*) FROM named) * 100 AS pct
FROM named
GROUP BY domain
