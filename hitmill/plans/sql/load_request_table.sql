WITH checked AS (
    SELECT *,
           CASE WHEN value = '' THEN 'empty'
                WHEN host = '' OR contains(host, ' ') THEN 'bad_host'
                WHEN instant IS NULL THEN 'bad_time'
                WHEN path IS NULL THEN 'bad_request'
                WHEN status IS NULL OR status NOT BETWEEN 100 AND 599 THEN 'bad_status'
                WHEN size IS NULL AND last_piece <> '-' THEN 'bad_size'
                ELSE 'loaded' END AS outcome
    FROM lines
)
SELECT line_id, outcome, host, instant, log_date, method, path, status, size
FROM checked
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM checked WHERE outcome <> 'loaded'
