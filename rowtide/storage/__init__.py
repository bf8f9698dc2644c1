"""Parquet tables with atomic batch commits and catalog registration.

Open-source Spark can neither merge into Parquet nor isolate readers from partial writes. These
classes add folder conventions to provide both. Spark does all reading, writing and merging of rows.
"""
