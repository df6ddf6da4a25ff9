SELECT country, requests, pct FROM host_slices WHERE is_remainder
