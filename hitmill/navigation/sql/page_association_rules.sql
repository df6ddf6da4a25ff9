WITH items AS (SELECT DISTINCT (host, visit_number) AS basket, page FROM visit_views),
total AS (SELECT count(DISTINCT basket) AS n FROM items),
common AS (
    SELECT basket, page
    FROM items, total
    QUALIFY count(*) OVER (PARTITION BY page) >= greatest(5, n / 500)
),
frequent AS (
    SELECT pages, count(*) AS visits
    FROM (
        SELECT [page] AS pages FROM common
        UNION ALL
        SELECT [a.page, b.page]
        FROM common AS a JOIN common AS b USING (basket)
        WHERE a.page < b.page
        UNION ALL
        SELECT [a.page, b.page, c.page]
        FROM common AS a JOIN common AS b USING (basket) JOIN common AS c USING (basket)
        WHERE a.page < b.page AND b.page < c.page
    )
    GROUP BY pages
    HAVING count(*) >= (SELECT greatest(5, n / 500) FROM total)
),
rules AS (
    SELECT [page FOR page IN pages IF page <> consequent] AS antecedent, consequent, visits
    FROM (SELECT *, unnest(pages) AS consequent FROM frequent WHERE len(pages) > 1)
)
SELECT antecedent, consequent, r.visits, r.visits / a.visits AS confidence,
       confidence / (c.visits / n) AS lift
FROM rules AS r
JOIN frequent AS a ON a.pages = antecedent
JOIN frequent AS c ON c.pages = [consequent], total
WHERE 4 * r.visits >= a.visits
