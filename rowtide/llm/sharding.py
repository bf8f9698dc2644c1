"""Uniform random shuffling into equal-sized shards.

Implements Gustedt, "Efficient Sampling of Random Permutations" (2008). First, the number of rows
each partition sends to each shard is sampled from the distribution induced by a uniform
permutation. Each partition then permutes its rows and assigns them to shards by those counts, and
each shard permutes the rows it receives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rowtide.llm.frames import join_results, partition_totals, checkpoint_rows

MAX_MATRIX_CELLS = 1 << 24

# NumPy's hypergeometric sampler requires a population smaller than this.
_LARGEST_URN = 10**9
# monotonically_increasing_id() starts at the partition ID shifted left by this many bits.
_ROW_BITS = 33
_BUCKETS_PER_TASK = 16


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it using a uniform random permutation.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result is
    deterministic for a given seed and partitioning. Row values are never inspected, so nulls, long
    texts and duplicates need no special handling. All columns are preserved, except that existing
    ``shard`` and ``slot`` columns are overwritten. With fewer rows than shards, the trailing shards
    are empty.
    """
    if not 0 < shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_MATRIX_CELLS}.")
    spark = rows.sparkSession
    packed_df = rows.select(struct("*").alias("row"))
    checkpointed_df = checkpoint_rows(packed_df.coalesce(MAX_MATRIX_CELLS // shards))
    counts = partition_totals(checkpointed_df, lit(1))
    matrix = sample_communication_matrix(counts, shards, np.random.default_rng(seed))
    partition_base_ids = np.arange(len(counts))[:, None] << _ROW_BITS
    broadcast_bounds = spark.sparkContext.broadcast(
        (partition_base_ids + matrix.cumsum(axis=1)).ravel()
    )

    @arrow_udf("int")
    def assign_shard(row_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_bounds.value, row_ids, side="right") % shards,
            pa.int32(),
        )

    indexed_df = checkpointed_df.withColumn("place", monotonically_increasing_id())
    permuted_df = indexed_df.sortWithinPartitions(xxhash64(lit(seed), "place"), "place")
    sharded_df = permuted_df.withColumn("place", monotonically_increasing_id()).select(
        "row",
        assign_shard("place").alias("shard"),
        xxhash64(lit(seed), lit("slot"), "place").alias("lot"),
    )
    num_tasks = max(len(counts), int(spark.conf.get("spark.sql.shuffle.partitions")))
    slotted_df = _with_slots(sharded_df, _BUCKETS_PER_TASK * num_tasks // shards + 1)
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return slotted_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ``shard``, with rows in slot order across name-sorted files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def sample_communication_matrix(
    counts: np.ndarray, shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard."""
    base_size, remainder = divmod(int(counts.sum()), shards)
    capacity = base_size + (np.arange(shards) < remainder)
    matrix = np.empty((len(counts), shards), np.int64)
    for partition, count in enumerate(counts.tolist()):
        matrix[partition] = _sample_hypergeometric(capacity, count, rng)
        capacity -= matrix[partition]
    return matrix


def _sample_hypergeometric(
    capacity: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``count`` free shard slots without replacement, for any population size.

    A population too large for NumPy is halved with a binomial split. Either the first half supplies
    the whole sample, or it is taken in full and the remainder is sampled from the second half. This
    keeps the distribution exact.
    """
    sampled = np.zeros_like(capacity)
    while capacity.sum() >= _LARGEST_URN:
        half = rng.binomial(capacity, 0.5)
        if half.sum() >= count:
            capacity = half
        else:
            sampled = sampled + half
            capacity = capacity - half
            count = count - int(half.sum())
    return sampled + rng.multivariate_hypergeometric(capacity, count)


def _with_slots(sharded_df: DataFrame, num_buckets: int) -> DataFrame:
    """Number each shard's rows in random order, ranking per bucket to spread it across tasks."""
    sharded_df = sharded_df.withColumn("bucket", pmod("lot", lit(num_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - col("count")
    bucket_counts_df = sharded_df.groupBy("shard", "bucket").count()
    offsets_df = bucket_counts_df.select(
        "shard", "bucket", bucket_offset.alias("start")
    )
    joined_df = join_results(
        sharded_df, offsets_df, shard=col("shard"), bucket=col("bucket")
    )
    rank = row_number().over(Window.partitionBy("shard", "bucket").orderBy("lot"))
    return joined_df.withColumn("slot", col("start") + rank - 1)
