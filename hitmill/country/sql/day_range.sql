SELECT min(day) AS min_day, max(day) AS max_day FROM lines
