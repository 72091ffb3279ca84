"""Data sources and sinks: export files, Parquet directories and SQL databases."""
