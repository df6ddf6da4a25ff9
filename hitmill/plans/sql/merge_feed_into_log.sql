WITH winners AS (
    SELECT *
    FROM log_feed
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY received_at DESC, value DESC, log_file DESC NULLS LAST) = 1
)
SELECT line_id, coalesce(a.log_file, w.log_file) AS log_file, coalesce(w.value, a.value) AS value,
       CASE WHEN a.value IS NULL THEN 'inserted' WHEN a.value <> w.value THEN 'updated'
            ELSE 'kept' END AS change
FROM access_log AS a FULL JOIN winners AS w USING (line_id)
