WITH progress AS (
    SELECT country,
           pages[list_position(pages, '/') + 1:] AS after_1,
           after_1[list_position(after_1, '/shop/') + 1:] AS after_2,
           after_2[list_position(after_2, '/shop/basket.html') + 1:] AS after_3,
           after_3[list_position(after_3, '/shop/thanks.html') + 1:] AS after_4
    FROM countries LEFT JOIN visits ON ends_with(host, suffix)
),
counted AS (
    SELECT country, [count(after_1), count(after_2), count(after_3), count(after_4)] AS reached
    FROM progress
    GROUP BY country
)
SELECT country, stage, page, reached[stage] AS visits,
       reached[stage] / nullif(reached[stage - 1], 0) * 100 AS pct_of_previous
FROM counted,
     (VALUES (1, '/'), (2, '/shop/'), (3, '/shop/basket.html'), (4, '/shop/thanks.html'))
         AS stages(stage, page)
