WITH searches AS (
    SELECT host, path,
           [p[3:] FOR p IN string_split(words[2][length(path) + 2:], '&') IF starts_with(p, 'q=')][1]
               AS written
    FROM (SELECT host, path, string_split(request, ' ') AS words FROM lines WHERE path IS NOT NULL)
)
SELECT CASE WHEN regexp_full_match(written, '([^%]|%[0-9A-Fa-f]{2})*')
            THEN url_decode(replace(written, '+', ' ')) ELSE written END AS term,
       count(*) AS searches, count(DISTINCT nullif(host, '')) AS hosts,
       count(DISTINCT path) AS paths
FROM searches
WHERE written <> ''
GROUP BY term
