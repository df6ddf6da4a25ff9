SELECT line_id, status FROM lines
