SELECT line_id, ts_text FROM lines
