"""Bucketing strategies, each a SQL expression that assigns a row to a numbered bucket.

A batch reads and rewrites only the buckets it touches. Smaller buckets make updates cheaper, while
larger ones produce fewer files. The expression is stored with the table when it is created.
"""

from rowtide.functions.columns import quoted

SINGLE_BUCKET = "0"

KEYS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 4096


def spans(column: str, width: int) -> str:
    """Bucket an integer column into ranges of ``width`` values, such as one day of timestamps."""
    return f"{quoted(column)} DIV {width}"


def range_bucket_expr(
    column: str, width: int = KEYS_PER_BUCKET, num_buckets: int = MAX_BUCKETS
) -> str:
    """Bucket a key by range using ``spans``, so that rows created together share a bucket.

    Bucket numbers wrap around at ``num_buckets``, so sparse keys cannot each create a folder.
    """
    return f"pmod({spans(column, width)}, {num_buckets})"


def hash_bucket_expr(column: str, num_buckets: int) -> str:
    """Hash a key with no meaningful order into ``num_buckets`` buckets of roughly equal size."""
    return f"pmod(xxhash64({quoted(column)}), {num_buckets})"
