WITH pieces AS (
    SELECT day, greatest(first_second, day * 86400) AS opened, last_second
    FROM (
        SELECT *, unnest(generate_series(first_second // 86400, last_second // 86400)) AS day
        FROM visits
    )
),
moments AS (
    SELECT m.day, moment, count(*) FILTER (opened = moment) AS opening, count(*) AS open_visits
    FROM (SELECT DISTINCT day, opened AS moment FROM pieces) AS m
    JOIN pieces AS p ON p.day = m.day AND moment BETWEEN opened AND last_second
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + day::INTEGER AS utc_date, sum(opening)::BIGINT AS visits,
       max(open_visits) AS peak_visits,
       make_timestamp(first(moment ORDER BY open_visits DESC, moment) * 1000000) AS peak_at
FROM moments
GROUP BY day
