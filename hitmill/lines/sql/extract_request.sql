SELECT line_id, request FROM lines
