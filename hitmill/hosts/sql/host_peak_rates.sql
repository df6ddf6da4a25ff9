SELECT host, count(*) AS requests, max(rate) AS peak_requests,
       first(instant ORDER BY rate DESC, instant) AS peak_start
FROM (
    SELECT host, instant,
           count(*) OVER (PARTITION BY host ORDER BY second
                          RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS rate
    FROM timed_lines
    WHERE host <> ''
)
GROUP BY host
