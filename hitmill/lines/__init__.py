"""Line-level operations on the raw log: parsing, filtering and data quality checks."""
