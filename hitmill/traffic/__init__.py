"""Traffic over time: trends, seasonality, dashboards and incidents."""
