"""Batch jobs and reports.

Each takes a Spark session and the input table directory, and returns a DataFrame. Jobs that write
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding module.
"""
