"""External sources and sinks: Parquet folders, CSV files, databases and sample data."""
