"""Runnable jobs.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables or models also take ``output_dir``. Where a result can be specified exactly, the
``<area>_sql`` module holds an equivalent DuckDB query that the tests use as a reference.
"""
