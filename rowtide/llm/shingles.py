"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    ranges,
    run_start_mask,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

    A shingle is ``width`` consecutive words. Words are split on ASCII whitespace, and only A-Z are
    lowercased. A shorter text yields a single shingle of all its words, or none if it has no words.
    """
    word_hashes, word_bounds = _hash_words(*flatten_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(word_bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = ranges(word_bounds[:-1], shingle_counts)
    text_stops = np.repeat(word_bounds[1:], shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        hashes = mix64(
            hashes
            + word_hashes.take(shingle_starts + offset, mode="clip")
            * (shingle_starts + offset < text_stops)
        )
    hashes = hashes.view(np.int64)
    bounds = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes, text_stops)
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[bounds]


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the per-text offsets into those hashes."""
    data = np.insert(data, bounds, ord(" "))
    bounds = bounds + np.arange(len(bounds))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    # Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word.
    chunk_counts = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * ranges(
        np.zeros_like(starts), chunk_counts
    )
    remaining_bytes = (np.repeat(stops, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, bounds)
