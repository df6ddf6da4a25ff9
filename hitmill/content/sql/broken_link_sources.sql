WITH scanners AS (
    SELECT host
    FROM (
        SELECT host,
               CASE WHEN status = 404 AND path NOT IN (SELECT path FROM site_files) THEN path END
                   AS probed
        FROM lines
    )
    GROUP BY host
    HAVING count(DISTINCT probed) >= 10 AND 2 * count(probed) >= count(*)
),
reader_lines AS (SELECT * FROM timed_lines ANTI JOIN scanners USING (host)),
blamed AS (
    SELECT miss.host, miss.path AS missing_path, miss.instant, view.page
    FROM reader_lines AS miss
    JOIN reader_lines AS view
      ON view.host = miss.host AND view.second BETWEEN miss.second - 300 AND miss.second
    WHERE miss.status = 404 AND miss.path IS NOT NULL AND view.page IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY miss.line_id ORDER BY view.second DESC, view.line_id DESC
    ) = 1
),
misses AS (
    SELECT page, missing_path, count(*) AS requests, count(DISTINCT host) AS hosts,
           max(instant) AS last_seen
    FROM blamed
    GROUP BY page, missing_path
)
SELECT row_number() OVER (ORDER BY hosts * hosts / viewers DESC, page, missing_path) AS rank,
       page, missing_path, requests, hosts, hosts / viewers * 100 AS viewer_pct, last_seen
FROM misses
JOIN (SELECT page, count(DISTINCT host) AS viewers FROM reader_lines GROUP BY page) USING (page)
