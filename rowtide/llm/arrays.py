"""NumPy and Arrow idioms for the work inside a task.

Lists of unequal length are kept flat: one array of all values, and ``bounds`` with the start of
each list and the end of the last.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Maps ASCII characters other than letters and digits to spaces.
_WORD_BYTE_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists with these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each value of consecutive lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """A mask of the places at which any key differs from the place before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices that weigh less than ``limit`` without their last item."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position and the end, the next eight bytes as a number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the bounds of its rows. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def flatten_normalized_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``flat_bytes`` in lower case, with a space for any ASCII sign that is no letter or digit."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    return _WORD_BYTE_TABLE[data], bounds


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each list."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """An array column with each list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Batches:
    """Cut batches so that each holds about ``size`` bytes of a text or binary column."""
    for batch in batches:
        for part in slice_by_weight(np.diff(flatten_bytes(batch[column])[1]), size):
            yield batch[part]


def align_batches_to_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut rows that are sorted by numeric keys between groups, and give each batch's bounds."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        starts = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        held = rows[starts[-1] :] if len(starts) else None
    if held is not None:
        yield held, np.array([0, len(held)])


def iter_groups(batches: Batches, *keys: str) -> Batches:
    """One batch per group of rows that are sorted by numeric keys."""
    for rows, bounds in align_batches_to_groups(batches, *keys):
        for start, stop in pairwise(bounds.tolist()):
            yield rows[start:stop]
