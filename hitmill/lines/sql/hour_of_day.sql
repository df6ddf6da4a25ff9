SELECT line_id, hour FROM lines
