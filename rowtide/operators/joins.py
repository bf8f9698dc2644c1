"""Skew-resistant joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, pmod, xxhash64

ROWS_PER_SALT = 1000

_KEY_HASH = "_key_hash"


def skew_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has few rows per key, so that AQE can split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which a side just aggregated by the join key does not. Adding a hash of the keys as an
    extra join key forces a new shuffle on that side. A side that is small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = (side.withColumn(_KEY_HASH, F.hash(*keys)) for side in (df, lookup))
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many join with salted keys.

    The inputs to such a join are small, so AQE does not detect the skew. Each key's left rows are
    hashed into as many salt buckets as needed, and its right rows are replicated to every bucket.
    """
    num_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    salt_counts = left.groupBy(*keys).agg(num_salts)
    row_hash = xxhash64(*left.columns)
    left = skew_lookup_join(left, salt_counts, keys).withColumn(
        "_salt", pmod(row_hash, "_salts")
    )
    exploded_salts = expr("explode(sequence(0, _salts - 1))")
    right = skew_lookup_join(right, salt_counts, keys).withColumn(
        "_salt", exploded_salts
    )
    # An explicit partition count prevents AQE from coalescing the partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_salt"]
    left, right = (
        side.drop("_salts").repartition(num_partitions, *join_keys)
        for side in (left, right)
    )
    return left.join(right, join_keys).drop("_salt")
