WITH dates AS (
    SELECT DISTINCT host, log_date,
           log_date - dense_rank() OVER (PARTITION BY host ORDER BY log_date)::INTEGER AS run
    FROM timed_lines
    WHERE host <> ''
),
runs AS (
    SELECT host, min(log_date) AS first_date, count(*) AS length,
           min(log_date) - lag(max(log_date)) OVER (PARTITION BY host ORDER BY run) - 1 AS absence
    FROM dates
    GROUP BY host, run
)
SELECT host, sum(length)::BIGINT AS active_days, count(*) AS streaks,
       max(length)::INTEGER AS longest_days,
       first(first_date ORDER BY length DESC, first_date) AS longest_start,
       coalesce(max(absence), 0)::INTEGER AS longest_absence
FROM runs
GROUP BY host
