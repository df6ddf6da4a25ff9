WITH RECURSIVE mutual AS (
    SELECT from_page, to_page FROM links INTERSECT SELECT to_page, from_page FROM links
),
reach (origin, page) AS (
    SELECT DISTINCT page, page FROM visit_views
    UNION
    SELECT origin, to_page FROM reach JOIN mutual ON from_page = page WHERE origin < to_page
)
SELECT page, min(origin) AS group_page, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY page
