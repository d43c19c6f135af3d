"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write also take ``out_dir``;
if it is omitted, they write to a new directory under ``spark.checkpoint.dir``. A ``*_sql`` module next to a job module
contains the equivalent DuckDB queries, and the tests compare the results of the two.
"""
