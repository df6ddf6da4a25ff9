SELECT line_id, host, day, hour FROM lines
