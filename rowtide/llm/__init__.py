"""Operators that turn a crawled corpus into training data for language models.

They filter pages and documents, remove duplicates, repeated text and benchmark contamination, and
write the result as shards, archives, token files or packed sequences. Nothing else in Rowtide
depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
