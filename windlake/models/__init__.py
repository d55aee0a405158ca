"""Statistical models, fitted by Spark aggregations or MLlib and applied as column expressions."""
