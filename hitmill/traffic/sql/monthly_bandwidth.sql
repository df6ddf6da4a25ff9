WITH slots AS (
    SELECT unnest(generate_series(min(second) // 300, max(second) // 300)) AS slot FROM timed_lines
),
intervals AS (
    SELECT make_timestamp(slot * 300000000) AS start, coalesce(sum(size), 0)::BIGINT AS sent
    FROM slots LEFT JOIN timed_lines ON second // 300 = slot
    GROUP BY slot
)
SELECT date_trunc('month', start)::DATE AS utc_month, count(*) AS intervals,
       sum(sent)::BIGINT AS total_size,
       8 * list(sent ORDER BY sent)[(95 * count(*) + 99) // 100] / 300 AS billed_bps,
       8 * max(sent) / 300 AS peak_bps, first(start ORDER BY sent DESC, start) AS peak_start
FROM intervals
GROUP BY utc_month
