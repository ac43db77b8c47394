"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables defined in ``tillbook.sources.tables``. Each query runs on
full tables with the retail chain's default parameters. Queries that write tables use a new
directory under ``spark.checkpoint.dir``. To use custom parameters or another output directory,
call the underlying function directly.
"""
