SELECT line_id, log_file, host, ts_text, request, status, bytes, day, hour, size FROM lines
