SELECT line_id, day FROM lines
