WITH weekly AS (
    SELECT week_start, page, count(DISTINCT host) AS readers
    FROM lines
    WHERE page IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT week_start, sum(readers)::DOUBLE AS total FROM weekly GROUP BY ALL),
scored AS (
    SELECT w.week_start, w.page, w.readers, coalesce(p.readers, 0) AS previous_readers,
           previous_readers * (now.total / before.total) AS expected,
           (w.readers - expected) / sqrt(expected + 1) AS score
    FROM weekly AS w
    JOIN totals AS now ON now.week_start = w.week_start
    JOIN totals AS before ON before.week_start = w.week_start - 7
    LEFT JOIN weekly AS p ON p.page = w.page AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY score DESC, page)::INTEGER AS rank,
       page, readers, previous_readers, score
FROM scored
WHERE score > 0
QUALIFY rank <= 9
