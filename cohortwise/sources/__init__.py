"""Reading sources (Parquet, catalog tables, JDBC) and writing extracts."""
