WITH RECURSIVE levels (depth, frontier, seen) AS (
    SELECT 0, ['/'], ['/']
    UNION ALL
    SELECT depth + 1, list(DISTINCT to_page), list_concat(seen, list(DISTINCT to_page))
    FROM (SELECT depth, seen, unnest(frontier) AS from_page FROM levels)
    JOIN links USING (from_page)
    WHERE NOT list_contains(seen, to_page)
    GROUP BY depth, seen
),
depths AS (SELECT depth, unnest(frontier) AS page FROM levels)
SELECT page, depth,
       (SELECT min(from_page)
        FROM links JOIN depths AS parent ON parent.page = from_page
        WHERE to_page = viewed.page AND parent.depth = own.depth - 1) AS via
FROM (SELECT DISTINCT page FROM visit_views) AS viewed LEFT JOIN depths AS own USING (page)
