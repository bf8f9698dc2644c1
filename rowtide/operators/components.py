"""Compute connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink
geometrically, the edge count never grows, and each step is an aggregation and a join. Edges are
first contracted within their own partitions, so no component has to fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
    when,
)

from rowtide.operators.joins import skew_lookup_join
from rowtide.session import truncate_lineage

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` with an edge to another node to the minimum node of its ``component``."""
    links = contract_to_stars(
        truncate_lineage(edges.select(src_col, dst_col).distinct()), src_col, dst_col
    )
    members = links.select(explode(array("high", "low")).alias("node"), "low")
    return members.distinct().withColumnRenamed("low", "component")


def contract_to_stars(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Link each component's minimum node (``low``) to all of its other nodes (``high``).

    ``edges`` should already be materialized.
    """
    links = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    links = links.filter(col("high") != col("low"))
    links = truncate_lineage(_local_stars(links))
    while not _is_star_forest(links):
        links = truncate_lineage(_small_star(_large_star(links)))
    return links


def _local_stars(links: DataFrame) -> DataFrame:
    """Contract edges into stars within each partition to reduce the distributed iterations."""
    chunk_size = LINKS_PER_TASK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            while (
                sum(map(len, chunk)) < chunk_size
                and (next_batch := next(batches, None)) is not None
            ):
                chunk.append(next_batch)
            table = pa.Table.from_batches(chunk)
            nodes, endpoints = np.unique(
                np.concatenate(table.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while ((roots := parent[endpoints])[0] != roots[1]).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            is_leaf = nodes != nodes[parent]
            yield pa.record_batch(
                [nodes[is_leaf], nodes[parent][is_leaf]], schema=table.schema
            )

    return links.mapInArrow(contract_partition, links.schema)


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = skew_lookup_join(links, min_neighbours, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = skew_lookup_join(links, _min_neighbours(links), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = stack(lit(2), col("high"), lit(True), col("low"), lit(False))
    by_node = links.select(endpoints.alias("node", "is_leaf")).groupBy("node")
    node_flags = by_node.agg((bool_or("is_leaf") & (count("*") > 1)).alias("tangled"))
    return node_flags.filter("tangled").isEmpty()
