WITH slotted AS (
    SELECT second // 600 AS slot, host, status BETWEEN 500 AND 599 AS failed FROM timed_lines
),
bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS run
    FROM slotted
    GROUP BY slot
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT make_timestamp(min(slot) * 600000000) AS episode_start,
       make_timestamp((max(slot) + 1) * 600000000) AS episode_end,
       count(*) AS requests, count(*) FILTER (failed) AS failures,
       count(DISTINCT host) FILTER (failed AND host <> '') AS hosts_hit
FROM slotted JOIN bad USING (slot)
GROUP BY run
