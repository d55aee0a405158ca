"""Data quality checks for the files, feeds and warehouse, each returned as a DataFrame."""
