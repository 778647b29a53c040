"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in :mod:`quotelake.sources.tables`. Queries that write
data accept an ``output_root``, which defaults to a new directory in the shared workspace.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""
