"""Deep-shallow sorting of selected suffixes.

Implements Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders suffixes by their leading bytes. The remaining ties share long
prefixes and are resolved with a blind trie, which reads each prefix only once.
"""

from itertools import pairwise

import numpy as np

from rowtide.llm.arrays import (
    sliding_uint64,
    lengths_to_parent_indices,
    run_offsets,
    run_start_mask,
)

SHALLOW_DEPTH = 28

# A sort key packs seven text bytes and a length byte recording how many of them are valid.
_KEY_BYTES = 7
_END = -1


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:stop]`` within each run of equal ``buckets``.

    Returns the sort order and the longest common prefix (LCP) array. Each LCP entry is the prefix
    length shared with the previous string in that order, or -1 at the start of a bucket.
    """
    order, tie_bounds = _multikey_quicksort(data, starts, stops, buckets)
    text = data.tobytes()
    spans = list(zip(starts.tolist(), stops.tolist()))

    def get_suffix(idx: int) -> bytes:
        start, stop = spans[idx]
        return text[start:stop]

    for group_start, group_stop in pairwise(tie_bounds.tolist()):
        if group_stop - group_start > 1:
            group = order[group_start:group_stop]
            order[group_start:group_stop] = group[
                _blind_sort([get_suffix(idx) for idx in group])
            ]
    lcp = np.full(len(order), -1)
    non_first_idx = np.flatnonzero(~run_start_mask(buckets))
    adjacent_pairs = zip(
        order[non_first_idx - 1].tolist(), order[non_first_idx].tolist()
    )
    lcp[non_first_idx] = [
        _common_prefix_length(get_suffix(first), get_suffix(second))
        for first, second in adjacent_pairs
    ]
    return order, lcp


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by the first ``SHALLOW_DEPTH`` bytes and the offsets of tied runs.

    Each pass applies a three-way partition to all unresolved runs at once, pivoting on their middle
    keys. Only the partition equal to the pivot advances to its next key.
    """
    packed_bytes = sliding_uint64(data, ">")
    order = np.arange(len(starts))
    depth = np.zeros(len(starts), int)
    is_run_start = run_start_mask(buckets)
    active_idx = np.arange(len(starts))
    while True:
        run_sizes = np.diff(
            np.append(np.flatnonzero(is_run_start[active_idx]), len(active_idx))
        )
        active_idx = active_idx[
            (np.repeat(run_sizes, run_sizes) > 1) & (depth[active_idx] < SHALLOW_DEPTH)
        ]
        if not len(active_idx):
            return order, np.append(np.flatnonzero(is_run_start), len(is_run_start))
        bounds = run_offsets(np.cumsum(is_run_start[active_idx]))
        run_ids = lengths_to_parent_indices(np.diff(bounds))
        suffix_idx = order[active_idx]
        key_starts = np.minimum(
            starts[suffix_idx] + depth[active_idx], stops[suffix_idx]
        )
        key_lengths = np.minimum(stops[suffix_idx] - key_starts, _KEY_BYTES).astype(
            np.uint64
        )
        keys = (
            packed_bytes[key_starts] & ~(np.uint64(2**64 - 1) >> 8 * key_lengths)
            | key_lengths
        )
        pivots = keys[(bounds[:-1] + bounds[1:]) // 2][run_ids]
        partition_ids = 3 * run_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[active_idx], partition_ids = (
            suffix_idx[permutation],
            partition_ids[permutation],
        )
        is_run_start[active_idx] = run_start_mask(partition_ids)
        depth[active_idx] += _KEY_BYTES * (partition_ids % 3 == 1)


def _blind_sort(strings: list[bytes]) -> list[int]:
    """Return the sort order of ``strings`` using a blind trie, which stores only branch positions.

    An internal node holds a branch position and a map from the byte there to a child. A leaf lists
    the indices of equal strings. A lookup inspects only the branch bytes and reaches a string with
    the longest common prefix with the new one, so a single comparison finds the insertion point.
    """

    def get_byte(string: bytes, position: int) -> int:
        return string[position] if position < len(string) else _END

    root = {_END: [0]}
    for idx, string in enumerate(strings[1:], start=1):
        node = root[_END]
        while isinstance(node, tuple):
            position, children = node
            node = children.get(get_byte(string, position)) or next(
                iter(children.values())
            )
        best_match = strings[node[0]]
        if best_match == string:
            node.append(idx)
            continue
        branch_position = _common_prefix_length(string, best_match)
        children, label = root, _END
        while isinstance(node := children[label], tuple) and node[0] < branch_position:
            children, label = node[1], string[node[0]]
        if not isinstance(node, tuple) or node[0] > branch_position:
            node = children[label] = (
                branch_position,
                {get_byte(best_match, branch_position): node},
            )
        node[1][get_byte(string, branch_position)] = [idx]

    order, stack = [], [root[_END]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += [node[1][label] for label in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def _common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8
