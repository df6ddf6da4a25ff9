SELECT lag(instant) OVER (ORDER BY instant) AS gap_start, instant AS gap_end,
       second - lag(second) OVER (ORDER BY instant) AS seconds
FROM (SELECT DISTINCT instant, second FROM timed_lines)
QUALIFY seconds > 600
