"""Exact substring deduplication using a distributed suffix array.

Each window of ``length`` bytes gets a content-defined anchor (a minimizer), so identical windows
get the same anchor. Consecutive windows sharing an anchor form a segment, and the bytes at the
anchor are its bucket key. Identical windows therefore land in the same bucket, and segments in
singleton buckets are never shuffled.

Suffixes within a bucket are ordered by a deep-shallow sort. A suffix whose longest common prefix
(LCP) with a neighbour is at least ``length`` bytes starts a repeat. Oversized buckets are salted
and sorted in parts. To find repeats across parts, their distinct segments are reprocessed as
shorter segments with longer keys. This terminates at the latest when the key is a whole window.

Windows of ``length`` words use the same algorithm, with word-aligned anchors and keys.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    sliding_uint64,
    flatten_bytes,
    lengths_to_parent_indices,
    run_start_mask,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from rowtide.llm.frames import join_results, repartition_and_sort
from rowtide.llm.suffix_sort import sort_suffixes
from rowtide.operators.joins import skew_lookup_join
from rowtide.session import truncate_lineage, scratch

UNSPACED_BYTES = 400

_BUCKET_KEY_BYTES = 100
_BUCKET_KEY_WORDS = 12
_REFINEMENT = 20
_TEXT_CHUNK_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 20
_SEGMENT_SCHEMA = "doc long, tag int, start long, lead long, echo long, bucket long, parts long, data binary"
# Repeated spans set `stop`; segments that need another pass set `data` instead.
_MATCH_RESULT_SCHEMA = "doc long, tag int, start long, stop long, data binary"

_SplitFn = Callable[..., Iterator[np.ndarray]]
_MatchFn = Callable[..., np.ndarray]


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    bucket_size: int = 512,
    passage_words: int | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences count, including overlapping ones within a document. Substrings never cross
    document boundaries. Adds ``spans``, the maximal repeated byte ranges of the UTF-8 text as
    ``start`` and exclusive ``stop``, and ``kept``, the remaining bytes. Existing columns with these
    names are overwritten.

    If ``passage_words`` is set, also adds ``passages``: the maximal spans covered by repeated
    sequences of that many whole words, regardless of byte length. Words are delimited by ASCII
    whitespace, and all whitespace bytes compare equal. Passages do not affect ``kept``.

    Null text is treated as empty, and texts shorter than ``length`` are kept whole. IDs may be null
    or non-unique, and duplicate rows count as repeats. Empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    annotated_df = _with_spans(
        docs, col("doc_id"), text, length, bucket_size, passage_words
    )
    remaining_bytes = _apply_span_removal(text, _remove_byte_spans, pa.binary())
    return annotated_df.withColumn(
        "kept", coalesce(remaining_bytes, text.cast("binary"))
    )


def drop_repeats(
    docs: DataFrame, length: int = 400, min_words: int = 0, bucket_size: int = 512
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from each document's ``text``.

    Partially covered characters are removed too, and documents that lose all their text are dropped.
    Spans with fewer than ``min_words`` words are retained unless they reach ``UNSPACED_BYTES``,
    which can happen in text without spaces. All other rows and columns are unchanged.
    """
    df = docs.select(struct("*").alias("row"))
    text = col("row.text")
    df = _with_spans(df, col("row.doc_id"), text, length, bucket_size)
    df = df.withColumn(
        "rest",
        _apply_span_removal(text, partial(_remove_text_spans, min_words), pa.string()),
    )
    updated_row = col("row").withField("text", coalesce("rest", text)).alias("changed")
    return df.filter("rest IS DISTINCT FROM ''").select(updated_row).select("changed.*")


def _with_spans(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    length: int,
    bucket_size: int,
    passage_words: int | None = None,
) -> DataFrame:
    if length < 1 or bucket_size < 4:
        raise ValueError(
            "A repeat needs at least one byte, and a bucket room for four segments."
        )
    if passage_words is not None and passage_words < 2:
        raise ValueError("A passage needs at least two words.")
    doc_key = coalesce(doc_id.cast("long"), xxhash64(text))
    text_hash = F.hash(text)
    texts_df = docs.select(
        doc_key.alias("doc"), text_hash.alias("tag"), text.alias("text")
    )
    spans_df = _find_repeated_bytes(texts_df, length, bucket_size)
    if passage_words is not None:
        passages_df = _find_repeated_words(texts_df, passage_words, bucket_size)
        spans_df = spans_df.join(
            passages_df.withColumnRenamed("spans", "passages"), ["doc", "tag"], "full"
        )
    coalesced_cols = {
        name: coalesce(name, array()) for name in spans_df.drop("doc", "tag").columns
    }
    return join_results(docs, spans_df, doc=doc_key, tag=text_hash).withColumns(
        coalesced_cols
    )


def _find_repeated_bytes(
    texts_df: DataFrame, length: int, bucket_size: int
) -> DataFrame:
    """Return merged ``spans`` for each text containing a repeated window of ``length`` bytes."""
    texts_df = texts_df.filter(octet_length("text") >= length)
    reach = max(length - min(max(length // 2, 8), _BUCKET_KEY_BYTES) + 1, 1)
    return _merge_spans(
        _find_repeated_spans(
            texts_df,
            _split_byte_segments,
            _find_byte_matches,
            length,
            reach,
            bucket_size,
        )
    )


def _find_repeated_words(
    texts_df: DataFrame, length: int, bucket_size: int
) -> DataFrame:
    """Return merged ``spans`` for each text containing a repeated window of ``length`` words."""
    # A window includes a space at each end, so that only whole words match.
    padded_text = concat(lit(" "), regexp_replace("text", r"[\t-\r]", " "), lit(" "))
    texts_df = texts_df.filter(octet_length("text") >= 2 * length - 1).withColumn(
        "text", padded_text
    )
    reach = max(length - _BUCKET_KEY_WORDS + 1, 1)
    spans_df = _find_repeated_spans(
        texts_df, _split_word_segments, _find_word_matches, length, reach, bucket_size
    )
    return _merge_spans(spans_df.withColumn("stop", col("stop") - 2))


def _find_repeated_spans(
    texts_df: DataFrame,
    split: _SplitFn,
    match: _MatchFn,
    length: int,
    reach: int,
    bucket_size: int,
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows.

    Each anchor is chosen from the first ``reach`` positions of its window.
    """
    fragments_df = texts_df.selectExpr(
        "doc", "tag", "0L AS start", "CAST(text AS binary) AS data"
    )
    match = partial(match, length=length)
    span_dfs = []
    while not span_dfs or not fragments_df.isEmpty():
        segments_df = _find_candidate_segments(
            fragments_df, partial(split, length=length, reach=reach), bucket_size
        )
        salted_df = segments_df.withColumn(
            "part", pmod(F.hash("doc", "start"), "parts")
        )
        salted_df = repartition_and_sort(salted_df, "bucket", "part")
        results_df = truncate_lineage(
            salted_df.mapInArrow(partial(_match_buckets, match), _MATCH_RESULT_SCHEMA)
        )
        span_dfs.append(results_df.filter("stop IS NOT NULL").drop("data"))
        fragments_df = results_df.filter("stop IS NULL").drop("stop")
        reach = math.ceil(reach / _REFINEMENT)
    return reduce(DataFrame.union, span_dfs)


def _find_candidate_segments(
    fragments_df: DataFrame, split: _SplitFn, bucket_size: int
) -> DataFrame:
    """Return segments in non-singleton buckets, with the number of ``parts`` each bucket needs.

    Only keys are shuffled to identify the candidates.
    """
    # Key collisions are harmless: the colliding fragments just share a candidate bucket list.
    fragments_df = fragments_df.withColumn(
        "piece", col("doc").bitwiseXOR(shiftleft("start", 32))
    )
    keyed_df = fragments_df.select("piece", "data")
    keyed_df = keyed_df.mapInArrow(partial(_names, split), "piece long, bucket long")
    with scratch(keyed_df) as bucket_keys_df:
        shared_buckets_df = bucket_keys_df.groupBy("bucket").count().filter("count > 1")
        num_parts = ceil(col("count") / bucket_size).alias("parts")
        candidates_df = (
            skew_lookup_join(bucket_keys_df, shared_buckets_df, "bucket")
            .groupBy("piece")
            .agg(
                collect_set("bucket").alias("wanted"),
                collect_set(when(num_parts > 1, struct("bucket", num_parts))).alias(
                    "crowded"
                ),
            )
        )
        fragments_df = join_results(
            fragments_df, candidates_df, "inner", piece=col("piece")
        )
    return fragments_df.mapInArrow(
        partial(_extract_candidate_segments, split), _SEGMENT_SCHEMA
    )


def _split_byte_segments(
    column: pa.Array, length: int, reach: int
) -> Iterator[np.ndarray]:
    """Yield the row, start, anchor, stop, ``echo`` and bucket of each segment in a binary column.

    Offsets are relative to the start of the column. Long texts are processed in chunks.
    """
    data, bounds = flatten_bytes(column)
    text = memoryview(data)
    key_bytes = length - reach + 1
    for chunk_start in range(0, len(data) - length + 1, _TEXT_CHUNK_BYTES):
        prefixes = sliding_uint64(
            data[chunk_start : chunk_start + _TEXT_CHUNK_BYTES + length - 1]
        )[:-1]
        segments = _find_anchored_segments(prefixes, chunk_start, bounds, length, reach)
        yield _assign_buckets(text, segments, segments[2] + key_bytes)


def _split_word_segments(
    column: pa.Array, length: int, reach: int
) -> Iterator[np.ndarray]:
    """Yield segments like ``_split_byte_segments``, with ``length`` and ``reach`` in words.

    Each row must be padded with a space at both ends.
    """
    data, bounds = flatten_bytes(column)
    text, (word_starts, word_stops) = memoryview(data), _find_word_boundaries(data)
    prefixes = sliding_uint64(data)[word_starts + 1]
    bounds = np.searchsorted(word_starts, bounds)
    for chunk_start in range(0, len(prefixes) - length + 1, _TEXT_CHUNK_BYTES):
        chunk = prefixes[chunk_start : chunk_start + _TEXT_CHUNK_BYTES + length - 1]
        rows, starts, anchors, stops = _find_anchored_segments(
            chunk, chunk_start, bounds, length, reach
        )
        segments = np.stack(
            [rows, word_starts[starts], word_starts[anchors], word_stops[stops - 1]]
        )
        yield _assign_buckets(text, segments, word_stops[anchors + length - reach])


def _find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and stop offsets, including one space on either side.

    ``data`` must begin and end with a space.
    """
    is_space = data == ord(" ")
    edges = np.flatnonzero(is_space[:-1] != is_space[1:])
    return edges[::2], edges[1::2] + 2


def _find_anchored_segments(
    prefixes: np.ndarray, chunk_start: int, bounds: np.ndarray, length: int, reach: int
) -> np.ndarray:
    """Return the row, start, anchor and stop of each segment in the chunk at ``chunk_start``.

    ``prefixes`` holds the eight bytes starting at each position of the chunk.
    """
    num_windows = len(prefixes) - length + 1
    anchors = _find_minimizers(prefixes, reach)[:num_windows]
    is_segment_start = run_start_mask(anchors)
    is_segment_start[
        bounds[(bounds >= chunk_start) & (bounds < chunk_start + num_windows)]
        - chunk_start
    ] = True
    starts = np.flatnonzero(is_segment_start)
    anchors = anchors[starts]
    stops = np.append(starts[1:], num_windows) + length - 1
    starts = starts + chunk_start
    anchors = anchors.astype(np.int64) + chunk_start
    stops = stops + chunk_start
    rows = np.searchsorted(bounds, starts, side="right") - 1
    segments = np.stack([rows, starts, anchors, np.minimum(stops, bounds[rows + 1])])
    return segments[:, starts + length <= bounds[rows + 1]]


def _assign_buckets(
    text: memoryview, segments: np.ndarray, key_stops: np.ndarray
) -> np.ndarray:
    """Append each segment's ``echo`` and bucket, a hash of the text from anchor to key stop."""
    key_spans = zip(segments[2].tolist(), key_stops.tolist())
    key_hashes = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in key_spans]
    buckets = np.array(key_hashes, np.uint64).view(np.int64)
    segments = np.vstack([segments, np.zeros_like(buckets), buckets])
    return (
        _collapse_periodic_segments(text, segments)
        if 2 * len(set(key_hashes)) < len(key_hashes)
        else segments
    )


def _collapse_periodic_segments(text: memoryview, segments: np.ndarray) -> np.ndarray:
    """Collapse the duplicate segments that periodic text produces every few bytes.

    The third and later copies of a segment are known repeats and need no sorting. They are dropped
    when they follow another duplicate, whose ``echo`` records how many more bytes they cover.
    """
    rows, starts, _, stops, extension_lengths, _ = segments
    counters = defaultdict(count)
    spans = zip(starts.tolist(), stops.tolist())
    prior_counts = np.array(
        [next(counters[xxhash.xxh3_128_digest(text[a:b])]) for a, b in spans]
    )
    keep_idx = np.flatnonzero(
        (prior_counts < 2) | (np.roll(prior_counts, 1) < 1) | run_start_mask(rows)
    )
    extension_lengths[keep_idx] = (
        stops[np.append(keep_idx[1:], len(rows)) - 1] - stops[keep_idx]
    )
    return segments[:, keep_idx]


def _find_minimizers(prefixes: np.ndarray, reach: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of ``reach`` prefixes."""
    keys = prefixes * GOLDEN_RATIO_64
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        keys = np.minimum(keys[:-step], keys[step:])
        window_size = window_size + step
    return keys.astype(np.uint32)


def _names(split: _SplitFn, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "data", _SORT_BATCH_BYTES):
        if row_buckets := [x[[0, -1]] for x in split(batch["data"])]:
            rows, buckets = np.hstack(row_buckets)
            yield pa.record_batch(
                {"piece": batch["piece"].take(rows), "bucket": buckets}
            )


def _extract_candidate_segments(split: _SplitFn, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "data", _SORT_BATCH_BYTES):
        data, bounds = flatten_bytes(batch["data"])
        text, candidate_keys = data.tobytes(), np.sort(batch["wanted"].flatten())
        part_counts = {
            entry["bucket"]: entry["parts"]
            for entry in batch["crowded"].flatten().tolist()
        }
        shifts = batch["start"].to_numpy() - bounds[:-1]
        for segments in split(batch["data"]):
            is_candidate = (
                candidate_keys.take(
                    np.searchsorted(candidate_keys, segments[-1]), mode="clip"
                )
                == segments[-1]
            )
            rows, starts, anchors, stops, extension_lengths, buckets = segments[
                :, is_candidate
            ]
            segment_data = [
                text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "tag": batch["tag"].take(rows),
                    "start": starts + shifts[rows],
                    "lead": anchors - starts,
                    "echo": extension_lengths,
                    "bucket": buckets,
                    "parts": np.array(
                        [part_counts.get(key, 1) for key in buckets.tolist()], int
                    ),
                    "data": pa.array(segment_data, pa.binary()),
                }
            )


def _match_buckets(match: _MatchFn, batches: Batches) -> Batches:
    """Yield each bucket's repeated spans, plus the distinct segments of oversized buckets."""
    batches = split_batches_by_bytes(batches, "data", _SORT_BATCH_BYTES)
    for batch, group_bounds in align_batches_to_groups(batches, "bucket", "part"):
        (data, bounds), buckets = flatten_bytes(
            batch["data"]
        ), lengths_to_parent_indices(np.diff(group_bounds))
        matches = match(data, bounds, bounds[:-1] + batch["lead"].to_numpy(), buckets)
        periodic_idx = np.flatnonzero(extension_lengths := batch["echo"].to_numpy())
        periodic_matches = [
            periodic_idx,
            np.zeros_like(periodic_idx),
            (np.diff(bounds) + extension_lengths)[periodic_idx],
        ]
        segment_idx, offsets, sizes = np.hstack([matches, periodic_matches])
        starts = batch["start"].to_numpy()[segment_idx] + offsets
        doc_keys = {name: batch[name].take(segment_idx) for name in ("doc", "tag")}
        null_data = pa.nulls(len(segment_idx), pa.binary())
        yield pa.record_batch(
            doc_keys | {"start": starts, "stop": starts + sizes, "data": null_data}
        )

        oversized_idx = np.flatnonzero(batch["parts"].to_numpy() > 1)
        content_ids = (
            batch["data"].take(oversized_idx).dictionary_encode().indices.to_numpy()
        )
        distinct_idx = oversized_idx[
            np.unique(buckets[oversized_idx] << 32 | content_ids, return_index=True)[1]
        ]
        next_pass_batch = batch.select(["doc", "tag", "start", "data"]).take(
            distinct_idx
        )
        yield next_pass_batch.add_column(
            3, "stop", pa.nulls(len(next_pass_batch), pa.int64())
        )


def _find_byte_matches(
    data: np.ndarray,
    bounds: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the segment, offset and size of each in-bucket match of at least ``length`` bytes."""
    segment_idx, anchor_distances = _find_match_starts(
        data, bounds[:-1], anchors, buckets
    )
    suffixes = np.stack(
        [
            buckets[segment_idx] * len(data) + anchor_distances,
            segment_idx,
            anchors[segment_idx] - anchor_distances,
        ]
    )
    suffixes = suffixes[:, bounds[segment_idx + 1] - suffixes[2] >= length]
    alignment_keys, segment_idx, starts = suffixes[:, np.argsort(suffixes[0])]
    order, lcp = sort_suffixes(data, starts, bounds[segment_idx + 1], alignment_keys)
    match_lengths = np.maximum(lcp, np.roll(lcp, -1))
    matches = np.stack(
        [segment_idx[order], (starts - bounds[segment_idx])[order], match_lengths]
    )
    return matches[:, match_lengths >= length]


def _find_word_matches(
    data: np.ndarray,
    bounds: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the ``_find_byte_matches`` results that contain at least ``length`` whole words.

    Each match is trimmed to its whole words plus one space at each end.
    """
    segment_idx, offsets, sizes = _find_byte_matches(
        data, bounds, anchors, buckets, 2 * length + 1
    )
    starts, (word_starts, word_stops) = bounds[
        segment_idx
    ] + offsets, _find_word_boundaries(data)
    first_word = np.searchsorted(word_starts, starts)
    end_word = np.searchsorted(word_stops, starts + sizes, "right")
    segment_idx, first_word, end_word = np.stack([segment_idx, first_word, end_word])[
        :, end_word - first_word >= length
    ]
    return np.stack(
        [
            segment_idx,
            word_starts[first_word] - bounds[segment_idx],
            word_stops[end_word - 1] - word_starts[first_word],
        ]
    )


def _find_match_starts(
    data: np.ndarray, starts: np.ndarray, anchors: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return candidate match starts as segment indices and distances before the anchor.

    A maximal match starts where two segments diverge when read backwards from their anchors. Once
    the reversed prefixes are sorted, these distances are the running minima of the LCP array in
    both directions, so only a few suffixes per segment need sorting.
    """
    order, lcp = sort_suffixes(
        data[::-1], len(data) - anchors, len(data) - starts, buckets
    )
    candidates = set()
    for scan_order, scan_lcp in ((order, lcp), (order[::-1], np.roll(lcp, -1)[::-1])):
        minima = []
        for segment_idx, distance in zip(scan_order.tolist(), scan_lcp.tolist()):
            while minima and minima[-1] >= distance:
                minima.pop()
            if distance >= 0:
                minima.append(distance)
            candidates.update(
                (segment_idx, anchor_distance) for anchor_distance in minima
            )
    return np.array(list(candidates), np.int64).reshape(-1, 2).T


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc", "tag").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(col("start") > prev_max_stop, col("start"))
    runs_df = spans.withColumn("opens", run_start).withColumn(
        "run", F.max("opens").over(doc_window)
    )
    merged_span = struct(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).alias("span")
    runs_df = (
        runs_df.groupBy("doc", "tag", "run").agg(merged_span).groupBy("doc", "tag")
    )
    return runs_df.agg(sort_array(collect_list("span")).alias("spans"))


def _split_around_spans(data: bytes, spans: list[tuple]) -> list[bytes]:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return [data[start:stop] for start, stop in zip(edges[::2], edges[1::2])]


def _remove_byte_spans(data: bytes, spans: list[tuple]) -> bytes:
    return b"".join(_split_around_spans(data, spans))


def _remove_text_spans(min_words: int, data: bytes, spans: list[tuple]) -> str:
    spans_to_remove = [
        (a, b)
        for a, b in spans
        if b - a >= UNSPACED_BYTES or len(data[a:b].split()) >= min_words
    ]
    return "".join(
        part.decode(errors="ignore")
        for part in _split_around_spans(data, spans_to_remove)
    )


def _apply_span_removal(
    text: Column,
    remove_fn: Callable[[bytes, list[tuple]], object],
    return_type: pa.DataType,
) -> Column:
    """Apply ``remove_fn`` to each text and its ``spans``.

    Rows without spans return null, so their text never has to leave the JVM.
    """

    @arrow_udf(str(return_type))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_lists = (
            [(span["start"], span["stop"]) for span in doc_spans]
            for doc_spans in spans.to_pylist()
        )
        rows = zip(texts.to_pylist(), span_lists)
        return pa.array(
            [
                remove_fn(data, doc_spans) if doc_spans else None
                for data, doc_spans in rows
            ],
            return_type,
        )

    # The optimizer would re-evaluate a deterministic UDF for each filter on its result.
    remove_spans_udf = remove_spans.asNondeterministic()
    return remove_spans_udf(when(size("spans") > 0, text.cast("binary")), col("spans"))
