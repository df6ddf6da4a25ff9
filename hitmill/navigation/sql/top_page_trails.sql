WITH trails AS (
    SELECT host, visit_number, lag(page, 2) OVER in_visit AS first_page,
           lag(page) OVER in_visit AS second_page, page AS third_page
    FROM visit_views
    WHERE previous_page IS DISTINCT FROM page
    WINDOW in_visit AS (PARTITION BY host, visit_number ORDER BY place)
),
counted AS (
    SELECT first_page, second_page, third_page, count(DISTINCT (host, visit_number)) AS visits,
           count(*) AS occurrences
    FROM trails
    WHERE first_page IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY visits DESC, occurrences DESC, first_page, second_page, third_page
       )::INTEGER AS rank, *
FROM counted
QUALIFY rank <= 100
