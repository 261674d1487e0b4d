"""Batch jobs and reports over captured topics.

Every job is called as ``job(spark, data)`` and returns a DataFrame; ``data`` is a data directory or
a mapping from table names to DataFrames. Jobs that write tables also accept an ``output_dir``;
without one, their tables are temporary and last until the application ends.
"""
