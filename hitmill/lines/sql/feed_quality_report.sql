WITH lags AS (
    SELECT make_timestamp(received_us)::DATE AS arrival_date,
           list_sort(list(greatest(received_us // 1000000 - second, 0))) AS seconds
    FROM deliveries
    WHERE second IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_date, count(*) AS deliveries,
           count(DISTINCT line_id) AS lines, count(*) - count(value) AS without_value
    FROM log_feed
    GROUP BY ALL
)
SELECT counts.*, seconds[(50 * len(seconds) + 99) // 100] AS p50_lag_seconds,
       seconds[(99 * len(seconds) + 99) // 100] AS p99_lag_seconds, seconds[-1] AS max_lag_seconds
FROM counts LEFT JOIN lags USING (arrival_date)
