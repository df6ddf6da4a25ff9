SELECT line_id, country, host, day, hour FROM country_lines
