"""Per-country traffic metrics: totals, top hosts, request shares and activity."""
