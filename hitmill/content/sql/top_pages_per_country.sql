WITH site AS (
    SELECT page, count(*) / sum(count(*)) OVER () AS site_share
    FROM lines
    WHERE page IS NOT NULL
    GROUP BY page
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, page)::INTEGER AS rank,
       page, count(*) AS views, count(DISTINCT host) AS hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY country) / site_share AS lift
FROM country_lines JOIN site USING (page)
GROUP BY country, page, site_share
QUALIFY rank <= 9
