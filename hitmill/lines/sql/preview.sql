SELECT line_id, value, host, ts_text, request, status, bytes, day, hour
FROM lines
ORDER BY line_id
LIMIT 20
