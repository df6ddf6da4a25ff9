SELECT *,
       name || printf(' - %.2f %%', pct) AS label,
       row_number() OVER (PARTITION BY country ORDER BY requests DESC, rank)::INTEGER
           AS legend_position
FROM host_slices
