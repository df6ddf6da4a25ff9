SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM links
