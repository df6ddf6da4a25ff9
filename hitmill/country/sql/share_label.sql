SELECT country, rank, name || printf(' - %.2f %%', pct) AS label FROM host_slices
