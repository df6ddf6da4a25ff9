WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(instant)), max(instant), INTERVAL 1 HOUR))
               AS hour_start
    FROM timed_lines
),
counted AS (
    SELECT country, hour_start, count(line_id) AS requests
    FROM (SELECT * FROM (SELECT DISTINCT country FROM timed_country_lines), hours)
    LEFT JOIN (SELECT *, date_trunc('hour', instant) AS hour_start FROM timed_country_lines)
        USING (country, hour_start)
    GROUP BY ALL
),
centred AS (
    SELECT *, median(requests) OVER (PARTITION BY country, hour(hour_start)) AS usual FROM counted
),
measured AS (
    SELECT *, median(abs(requests - usual)) OVER (PARTITION BY country, hour(hour_start)) AS spread
    FROM centred
)
SELECT *, (requests - usual) / greatest(spread, 1) AS score,
       CASE WHEN score > 5 THEN 'spike' WHEN score < -3 THEN 'drop' ELSE 'normal' END AS flag
FROM measured
