WITH combined AS (
    SELECT unnest(regexp_extract(
        value,
        '(?s)^([^ ]+) [^ ]+ [^ ]+ \[[^\]]*\] "(.*?)" ([0-9]{3}) (?:[0-9]{1,12}|-) "([^"]*)" "[^"]*"$',
        ['host', 'request', 'status', 'referrer']
    ))
    FROM access_log
),
referrals AS (
    SELECT host, status, referrer, string_split(request, ' ')[2] AS target,
           CASE WHEN starts_with(target, '/') THEN split_part(target, '?', 1) END AS path,
           regexp_extract(
               referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)', 1
           ) AS written,
           translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           CASE WHEN referrer = '-' THEN '(direct)'
                ELSE coalesce(nullif(regexp_replace(lowered, '\.$', ''), ''), '(other)') END AS site
    FROM combined
    WHERE host <> ''
)
SELECT site, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (status IN ('404', '410')) AS dead_ends,
       first(path ORDER BY on_path DESC, path) FILTER (path IS NOT NULL) AS top_path
FROM (SELECT *, count(*) OVER (PARTITION BY site, path) AS on_path FROM referrals)
GROUP BY site
