"""Whole jobs and reports over the feed's tables.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame; ``tables_dir`` holds one Parquet folder per table.
"""
