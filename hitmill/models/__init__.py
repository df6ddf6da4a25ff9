"""Models trained on the access log: classification, clustering, forecasting and recommendation."""
