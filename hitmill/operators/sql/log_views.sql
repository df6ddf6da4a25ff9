-- How a log line is read, and the tables that most statements start from.
WITH all_lines AS NOT MATERIALIZED (
    SELECT true AS archived, line_id, log_file, NULL::BIGINT AS received_us, value FROM access_log
    UNION ALL
    SELECT false, line_id, log_file, epoch_us(received_at), value FROM log_feed
    WHERE value IS NOT NULL
),
line_texts AS NOT MATERIALIZED (
    SELECT *,
           regexp_extract(value, '(?s)^(.*) - -', 1) AS host,
           regexp_extract(value, '(?s)^.* - - \[(.*)\]', 1) AS ts_text,
           regexp_extract(value, '(?s)^.*"(.*)"', 1) AS request,
           string_split(value, ' ') AS pieces
    FROM all_lines
),
line_parts AS NOT MATERIALIZED (
    SELECT *,
           [TRY_CAST(regexp_extract(t, '^[ \t]*([+-]?[0-9]+)(\.[0-9]*)?[ \t]*$', 1) AS INTEGER)
            FOR t IN [pieces[-2], pieces[-1], ts_text[1:2], ts_text[13:14]]] AS numbers,
           string_split(request, ' ') AS words,
           CASE WHEN regexp_full_match(
                    ts_text,
                    '[0-9]{2}/[A-Z][a-z]{2}/(199[0-9]|20[0-9]{2}):([01][0-9]|2[0-3])'
                    || '(:[0-5][0-9]){2} [+-](0[0-9]|1[0-4])[0-5][0-9]')
                THEN try_strptime(ts_text[1:20], '%d/%b/%Y:%H:%M:%S') END AS wall_clock
    FROM line_texts
),
line_fields AS NOT MATERIALIZED (
    SELECT archived, line_id, log_file, received_us, value, host, ts_text, request,
           numbers[1] AS status, numbers[2] AS bytes, numbers[3] AS day, numbers[4] AS hour,
           pieces[-1] AS last_piece,
           TRY_CAST(regexp_extract(pieces[-1], '^[0-9]{1,12}$') AS BIGINT) AS size,
           words[1] AS method,
           CASE WHEN starts_with(words[2], '/') THEN split_part(words[2], '?', 1) END AS path,
           wall_clock::DATE AS log_date,
           date_trunc('week', wall_clock)::DATE AS week_start,
           epoch(wall_clock)::BIGINT
               - CASE WHEN ts_text[22] = '-' THEN -60 ELSE 60 END
               * (TRY_CAST(ts_text[23:24] AS BIGINT) * 60 + TRY_CAST(ts_text[25:26] AS BIGINT))
               AS second,
           make_timestamp(second * 1000000) AS instant,
           CASE WHEN second IS NOT NULL AND host <> '' AND method = 'GET' AND status IN (200, 304)
                     AND (ends_with(path, '/') OR ends_with(path, '.html'))
                THEN path END AS page
    FROM line_parts
),
lines AS (SELECT * FROM line_fields WHERE archived),
deliveries AS (SELECT * FROM line_fields WHERE NOT archived),
timed_lines AS (SELECT * FROM lines WHERE second IS NOT NULL),
country_lines AS (
    SELECT country, utc_offset_minutes, lines.*
    FROM lines JOIN countries ON ends_with(host, suffix) AND host <> ''
),
timed_country_lines AS (SELECT * FROM country_lines WHERE second IS NOT NULL),
log_dates AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM timed_lines
),
ranked_hosts AS (
    SELECT country, host, count(*) AS requests,
           row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, host)::INTEGER AS rank,
           sum(count(*)) OVER (PARTITION BY country)::BIGINT AS total
    FROM country_lines
    GROUP BY country, host
),
host_slices AS (
    SELECT country, rank, host AS name, false AS is_remainder, requests,
           requests / total * 100 AS pct
    FROM ranked_hosts
    WHERE rank <= 9
    UNION ALL
    SELECT country, 10, rest_label, true, sum(IF(rank > 9, requests, 0))::BIGINT AS rest,
           rest / total * 100
    FROM ranked_hosts JOIN countries USING (country)
    GROUP BY country, rest_label, total
),
day_hours AS (
    SELECT day::INTEGER AS day, unnest(range(24))::INTEGER AS hour
    FROM (SELECT unnest(generate_series(min(day), max(day))) AS day FROM lines)
),
busiest_cells AS (
    SELECT country, host, day, hour, count(line_id) AS requests
    FROM (SELECT country, host, day, hour FROM ranked_hosts, day_hours WHERE rank = 1)
    LEFT JOIN lines USING (host, day, hour)
    GROUP BY ALL
),
visit_lines AS (
    SELECT *, sum(IF(pause <= 1800, 0, 1)) OVER in_time::INTEGER AS visit_number
    FROM (
        SELECT *, second - lag(second) OVER (PARTITION BY host ORDER BY second, line_id) AS pause
        FROM timed_lines
        WHERE host <> ''
    )
    WINDOW in_time AS (PARTITION BY host ORDER BY second, line_id ROWS UNBOUNDED PRECEDING)
),
visits AS (
    SELECT host, visit_number, min(second) AS first_second, max(second) AS last_second,
           min(instant) AS visit_start, max(instant) AS visit_end, count(*) AS requests,
           count(page) AS page_views, coalesce(sum(size), 0)::BIGINT AS total_size,
           list(page ORDER BY second, line_id) FILTER (page IS NOT NULL) AS pages
    FROM visit_lines
    GROUP BY host, visit_number
),
visit_views AS (
    SELECT host, visit_number, second, page, row_number() OVER in_visit AS place,
           lag(page) OVER in_visit AS previous_page, lead(second) OVER in_visit AS next_second
    FROM visit_lines
    WHERE page IS NOT NULL
    WINDOW in_visit AS (PARTITION BY host, visit_number ORDER BY second, line_id)
),
links AS (
    SELECT previous_page AS from_page, page AS to_page, count(*) AS transitions,
           count(DISTINCT host) AS hosts
    FROM visit_views
    WHERE previous_page <> page
    GROUP BY ALL
)
