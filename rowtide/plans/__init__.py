"""Predefined jobs over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A job composes sources, layers and reports, and writes its tables to a new workspace under the
cluster's shared directory. Each job module has a matching ``*_sql`` module with DuckDB reference
queries, and the tests compare the results of the two.
"""
