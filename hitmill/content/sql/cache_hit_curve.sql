WITH fetches AS (
    SELECT country, path, size,
           row_number() OVER (PARTITION BY country ORDER BY second, line_id) AS place
    FROM timed_country_lines
    WHERE method = 'GET' AND status = 200 AND path IS NOT NULL AND size IS NOT NULL
),
spaced AS (
    SELECT *, lag(place) OVER same AS previous, lead(place) OVER same AS following
    FROM fetches
    WINDOW same AS (PARTITION BY country, path, size ORDER BY place)
),
judged AS (
    SELECT now.country, capacity, now.size,
           now.previous IS NOT NULL
               AND now.size + coalesce(sum(other.size) FILTER (other.size <= capacity), 0)
                   <= capacity AS is_hit
    FROM spaced AS now
    LEFT JOIN spaced AS other
      ON other.country = now.country AND other.place > now.previous AND other.place < now.place
     AND coalesce(other.following > now.place, true),
         unnest([1000000, 10000000, 100000000, 1000000000]::BIGINT[]) AS caches(capacity)
    GROUP BY now.country, now.place, now.previous, now.size, capacity
)
SELECT country, capacity, count(*) AS requests, sum(size)::BIGINT AS total_size,
       count(*) FILTER (is_hit) AS hits, sum(IF(is_hit, size, 0))::BIGINT AS hit_size,
       hits / requests * 100 AS hit_pct, hit_size / nullif(total_size, 0) * 100 AS size_pct
FROM judged
GROUP BY country, capacity
