"""Batch jobs.

Every job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs
that write results also take ``output_dir``, which defaults to a new directory on shared storage.
Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the corresponding jobs' output.
"""
