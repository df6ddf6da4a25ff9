SELECT host, len(hours) AS requests,
       [len([h FOR h IN hours IF h = wanted]) FOR wanted IN range(24)] AS counts,
       (list_position(counts, list_max(counts)) - 1)::INTEGER AS peak_hour,
       len(list_distinct(hours))::INTEGER AS active_hours
FROM (
    SELECT host, list(hour) AS hours
    FROM lines
    WHERE host <> '' AND hour BETWEEN 0 AND 23
    GROUP BY host
)
