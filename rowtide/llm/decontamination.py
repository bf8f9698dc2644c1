"""Benchmark decontamination: find documents containing exact or near matches of benchmark items.

The benchmark is indexed in blocks of bounded size, and each block is broadcast, so the corpus is
never shuffled. Within a task, item-sized windows start at every word, and at every character inside
long runs without spaces. Windows are embedded by random walks and looked up by locality-sensitive
hashing (LSH) on sampled symbols. Each candidate is then verified by its exact edit distance.

Embedding is expensive, so windows that cannot be part of any match are pruned first. The prefilter,
in ``gram_filter``, has no false negatives.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from rowtide.llm.arrays import Batches, run_start_mask, split_batches_by_bytes
from rowtide.llm.edit_index import (
    SizeClass,
    min_substring_edit_distance,
    normalize,
    window_starts,
)
from rowtide.llm.frames import join_results, select_id_and_text
from rowtide.llm.gram_filter import NGramFilter

logger = logging.getLogger(__name__)

# Tolerates a few replaced words, or a copy missing its last 10%.
MAX_EDIT_RATIO = 0.15

_SIZE_CLASS_RATIO = 1.5
_TEXT_BATCH_BYTES = 8 << 20
_LEAK_COLUMNS = ["doc_id", "item_id", "edits", "item_bytes", "text_hash"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = 0.99,
    block_bytes: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each document and benchmark row (``item_id``, ``text``) found in it.

    Both texts are lowercased, and each run of ASCII punctuation and whitespace is collapsed to one
    space. A document substring matches if its edit distance is at most ``edit_ratio`` times the
    item's length in UTF-8 bytes. Matches at that limit are found with probability ``recall``, and
    exact matches are always found.
    Returns ``doc_id``, ``item_id``, ``edits``, ``item_bytes`` and the document's ``text_hash``.

    Texts that are null or contain no words never match. Ids may be null or non-unique, and
    duplicate rows produce duplicate results. Other columns are ignored. If either input is empty,
    so is the result. The corpus is scanned once per ``block_bytes`` of benchmark text.
    """
    if not 0 <= edit_ratio <= 0.2 or not 0 < recall <= 1:
        raise ValueError(
            "The share of edits must be from 0 to 0.2, and the recall in (0, 1]."
        )
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    items = benchmark.select(col("item_id").cast("long"), "text").filter("text <> ''")
    total_bytes = items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    leak_dfs = []
    schema = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(F.hash("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        index = BenchmarkIndex(block_items, edit_ratio, recall, seed)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(index)
        )
        leak_dfs.append(
            texts.mapInArrow(partial(_find_leaks_in_batches, broadcast_index), schema)
        )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, edit_ratio: float = MAX_EDIT_RATIO
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    leaks = find_leaks(docs, benchmark, edit_ratio)
    leaks = leaks.select(zeroifnull("doc_id").alias("doc_id"), "text_hash")
    join_keys = {"doc_id": zeroifnull("doc_id"), "text_hash": xxhash64("text")}
    return join_results(docs, leaks, "left_anti", **join_keys)


class BenchmarkIndex:
    """Index of a block of benchmark items by size class, with an n-gram prefilter per class."""

    def __init__(self, items: pa.Table, edit_ratio: float, recall: float, seed: int):
        data, offsets = normalize(items["text"].combine_chunks())
        self.item_ids = defaultdict(list)
        items_by_size = defaultdict(list)
        for item_id, (start, stop) in zip(
            items["item_id"].to_pylist(), pairwise(offsets)
        ):
            if stop > start:
                self.item_ids[data[start : stop - 1].tobytes()].append(item_id)
        for item in sorted(self.item_ids):
            items_by_size[int(math.log(len(item), _SIZE_CLASS_RATIO))].append(item)
        self.classes = [
            SizeClass.of(group, edit_ratio, recall, seed)
            for group in items_by_size.values()
        ]
        if (
            min_recall := min(
                (size_class.recall for size_class in self.classes), default=1
            )
        ) < recall:
            logger.warning(
                "Copies with all edits allowed are found with recall %.3f.", min_recall
            )
        self._filters = [
            NGramFilter(size_class.items, size_class.allowed)
            for size_class in self.classes
        ]

    def search(self, texts: pa.Array) -> dict[tuple[int, bytes], int]:
        """Return the minimum edit distance for each matching (row index, item) pair."""
        data, row_offsets = normalize(texts)
        starts_by_gap = {
            gap: window_starts(data, gap)
            for gap in {size_class.gap for size_class in self.classes}
        }
        matches = {}
        for size_class, prefilter in zip(self.classes, self._filters):
            candidates = size_class.candidates(
                data,
                prefilter.passing(
                    data, starts_by_gap[size_class.gap], size_class.width
                ),
            )
            for row, item_idx, start, stop in _merge_candidate_spans(
                size_class, candidates, row_offsets
            ):
                item = size_class.items[item_idx]
                distance = min_substring_edit_distance(item, data[start:stop].tobytes())
                if distance <= matches.get((row, item), size_class.allowed[item_idx]):
                    matches[row, item] = distance
        return matches


def _merge_candidate_spans(
    size_class: SizeClass, candidates: np.ndarray, row_offsets: np.ndarray
) -> Iterator[list[int]]:
    """Merge nearby candidates into spans to verify, as [row index, item index, start, stop]."""
    positions, item_indices, item_offsets = candidates
    rows = np.searchsorted(row_offsets, positions, side="right") - 1
    item_lengths = np.array([len(item) for item in size_class.items])[item_indices]
    padding = 2 * np.array(size_class.allowed)[item_indices] + 16
    # Estimated start of the item within its row, rounded down to a multiple of the padding.
    item_starts = (
        row_offsets[rows]
        + (positions - item_offsets - row_offsets[rows]) // padding * padding
    )
    starts = np.maximum(item_starts - padding, row_offsets[rows])
    stops = np.minimum(
        item_starts + item_lengths + 2 * padding, row_offsets[rows + 1] - 1
    )
    spans = np.stack([rows, item_indices, starts, stops])
    spans = spans[:, run_start_mask(*spans)]
    return iter(np.unique(spans, axis=1).T.tolist())


def _find_leaks_in_batches(shared: Broadcast, batches: Batches) -> Batches:
    index = cloudpickle.loads(shared.value)
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        leaks = [
            (row, item_id, distance, len(item))
            for (row, item), distance in index.search(batch["text"]).items()
            for item_id in index.item_ids[item]
        ]
        if leaks:
            row_indices, *match_columns = (
                pa.array(values, pa.int64()) for values in zip(*leaks)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                *match_columns,
                batch["text_hash"].take(row_indices),
            ]
            yield pa.record_batch(columns, _LEAK_COLUMNS)
