SELECT host, count(*) AS requests, count(probed) AS probes, count(DISTINCT probed) AS probed_paths,
       probes / requests * 100 AS probe_pct, probed_paths >= 10 AND probe_pct >= 50 AS is_scanner
FROM (
    SELECT host,
           CASE WHEN status = 404 AND path NOT IN (SELECT path FROM site_files) THEN path END
               AS probed
    FROM lines
    WHERE host <> ''
)
GROUP BY host
HAVING probes > 0
