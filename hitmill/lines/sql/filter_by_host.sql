SELECT line_id, host, ts_text, request, status, bytes, day, hour
FROM lines
WHERE host = 'gate1.tolvireka.example.ca'
