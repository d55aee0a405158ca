"""I/O for CSV feeds, the plant registry, Parquet tables and scratch storage."""
