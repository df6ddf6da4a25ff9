SELECT line_id, host FROM lines
