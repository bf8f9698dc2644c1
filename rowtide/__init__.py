"""Rowtide: change-data-capture jobs for open-source PySpark.

Row-level changes from a source database arrive on a topic or as landing files. Rowtide stores them
in an append-only bronze table, merges them into a silver replica and builds gold reports from it.
"""

__version__ = "0.1.0"
