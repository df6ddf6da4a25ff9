WITH RECURSIVE leaving AS (
    SELECT page, sum(times)::BIGINT AS departures
    FROM (
        SELECT from_page AS page, transitions AS times FROM links
        UNION ALL
        SELECT page, 1 FROM visit_views WHERE next_second IS NULL
    )
    GROUP BY page
),
first_arrivals (moves, page, chance) AS (
    SELECT 0, '/shop/thanks.html', 1::DOUBLE
    UNION ALL
    SELECT moves + 1, from_page, sum(chance * transitions / departures)
    FROM first_arrivals AS later
    JOIN links ON to_page = later.page
    JOIN leaving ON leaving.page = from_page
    WHERE moves < 10 AND from_page <> '/shop/thanks.html'
    GROUP BY moves, from_page
)
SELECT page, departures, coalesce(sum(chance), 0) AS probability
FROM leaving LEFT JOIN first_arrivals USING (page)
GROUP BY ALL
