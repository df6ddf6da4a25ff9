SELECT line_id, bytes FROM lines
