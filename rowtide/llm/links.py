"""Derive each row's connected component and link count from links between exact-duplicate classes.

Individual links are never shuffled. The task that finds them emits one summary per class instead:
the number of rows the class is linked to locally, and the id of its local component root.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from rowtide.operators.components import contract_to_stars
from rowtide.operators.joins import skew_lookup_join

LINK_SUMMARY_SCHEMA = "digest binary, id long, root long, links long"


def summarize_links(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Summarize an adjacency matrix of classes, each with a ``digest``, ``id`` and ``copies``."""
    columns = ["digest", "id", "copies"]
    classes = pa.concat_batches([left.select(columns), right.select(columns)])
    copies = classes["copies"].to_numpy()
    link_counts = np.concatenate(
        [adjacency @ copies[len(left) :], copies[: len(left)] @ adjacency]
    )
    ids, nodes = np.unique(classes["id"].to_numpy(), return_inverse=True)
    left_indices, right_indices = np.nonzero(adjacency)
    roots = _find_component_roots(
        len(ids), nodes[left_indices], nodes[right_indices + len(left)]
    )
    summary = {"digest": classes["digest"], "id": ids[nodes], "root": ids[roots[nodes]]}
    return pa.record_batch(summary | {"links": link_counts}).filter(link_counts > 0)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component."""
    root = np.arange(num_nodes)
    while ((src := root[src]) != (dst := root[dst])).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def with_components(
    df: DataFrame, classes_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows that have an ``id`` and a class ``digest``.

    ``classes_df`` holds the minimum ``id`` and the number of ``copies`` for each digest. A row with
    a null digest has no links.
    """
    components_df = contract_to_stars(summaries_df, "id", "root").toDF(
        "id", "component"
    )
    link_counts_df = summaries_df.groupBy("digest").agg(F.sum("links").alias("links"))
    joined_df = classes_df.join(link_counts_df, "digest", "left").join(
        components_df, "id", "left"
    )
    labels_df = joined_df.select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
    )
    defaults = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("component_id", "id"),
    }
    return skew_lookup_join(df, labels_df, "digest", "left").withColumns(defaults)
