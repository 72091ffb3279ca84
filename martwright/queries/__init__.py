"""Predefined queries over a folder of marketplace tables.

Every public function in the topic modules takes `(spark, data_dir)` and returns a DataFrame. The
folder contains `raw_<source>.parquet` for each source and the archive `source_files.parquet`. Queries
that write tables use a new folder under `spark.checkpoint.dir` and return the data read back from it.

Each topic module has a matching `<topic>_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
