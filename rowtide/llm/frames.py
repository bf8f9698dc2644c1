"""DataFrame helpers shared by the corpus operators."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rowtide.operators.tally import ObservedMetrics
from rowtide.session import truncate_lineage, get_shared_folder

MAX_BROADCAST_BYTES = 32 << 20
TASK_TEXT_BYTES = 256 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def estimate_text_partitions(texts_df: DataFrame) -> int:
    """Return a partition count that uses all cores and caps each at about ``TASK_TEXT_BYTES``."""
    total_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / TASK_TEXT_BYTES), parallelism)


def join_results(
    rows: DataFrame, results: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join narrow ``results`` to wide ``rows``; ``keys`` maps each join key to a ``rows`` expression.

    The results are materialized and measured first. Up to ``MAX_BROADCAST_BYTES`` they are broadcast
    to avoid shuffling ``rows``. Above that, both sides are shuffled and adaptive query execution can
    split a skewed key. A result column replaces any column of the same name in ``rows``.
    """
    size_expr = " + ".join(
        _size_estimate_expr(field.name, field.dataType) for field in results.schema
    )
    metrics = ObservedMetrics(results, {"bytes": f"zeroifnull(sum({size_expr}))"})
    results = truncate_lineage(metrics.rows)
    if metrics.result()["bytes"] <= MAX_BROADCAST_BYTES:
        results = broadcast(results)
    prefix = "_" * (1 + max(name.count("_") for name in rows.columns))
    prefixed_df = results.toDF(*(prefix + name for name in results.columns))
    joined_df = rows.join(
        prefixed_df, [col(prefix + name) == key for name, key in keys.items()], how
    )
    renames = {prefix + name: name for name in results.columns if name not in keys}
    return joined_df.drop(
        *renames.values(), *(prefix + name for name in keys)
    ).withColumnsRenamed(renames)


def _size_estimate_expr(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in a Spark row."""
    variable_size = "0"
    if isinstance(kind, StringType | BinaryType):
        variable_size = f"octet_length({expr})"
    elif isinstance(kind, StructType):
        variable_size = " + ".join(
            _size_estimate_expr(f"{expr}.{field.name}", field.dataType)
            for field in kind
        )
    elif isinstance(kind, ArrayType):
        variable_size = f"aggregate({expr}, 0L, (sum, item) -> sum + {_size_estimate_expr('item', kind.elementType)})"
    return f"(8L + coalesce({variable_size}, 0))"


def repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions so that each group is contiguous."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def assign_pair_tiles(
    rows: DataFrame, key: str, hash_col: Column, size: int
) -> DataFrame:
    """Co-locate every pair of rows with the same ``key`` in a tile of up to about ``2 * size`` rows.

    A key with more than ``size`` rows is split into slices by hashing ``hash_col``. Tile
    (``low``, ``high``) holds the rows whose ``slice`` is either value. The output is partitioned
    and sorted by key and tile.
    """
    slices_df = rows.groupBy(key).agg(
        ceil(count("*") / size).cast("int").alias("slices")
    )
    rows = join_results(rows, slices_df.filter("slices > 1"), **{key: col(key)}).fillna(
        {"slices": 1}
    )
    rows = rows.withColumn("slice", pmod(F.hash(hash_col), "slices"))
    rows = rows.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    tile_cols = {"low": least("slice", "other"), "high": greatest("slice", "other")}
    return repartition_and_sort(
        rows.withColumns(tile_cols).drop("slices", "other"), key, "low", "high"
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that partitioning and row order stay stable."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def partition_totals(rows: DataFrame, amount: Column) -> np.ndarray:
    """Sum ``amount`` per partition of checkpointed ``rows``, up to the last non-empty partition."""
    amounts_df = rows.select(spark_partition_id().alias("part"), amount.alias("amount"))
    totals = dict(amounts_df.groupBy("part").sum("amount").collect())
    return np.array(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)], np.int64
    )
