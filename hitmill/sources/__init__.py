"""I/O for text logs, Parquet input tables, result stores and scratch space."""
