SELECT country, line_id, host, ts_text, request, status, bytes, day, hour
FROM lines JOIN ranked_hosts USING (host)
WHERE rank = 1
