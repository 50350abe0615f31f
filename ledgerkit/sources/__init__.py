"""Reading and writing tables: Parquet detail tables, CSV extracts, the warehouse."""
