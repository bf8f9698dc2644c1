"""A lossless n-gram filter for text positions that may approximately match an item.

A match with ``k`` edits preserves all but at most ``k * q`` of the item's ``q``-byte n-grams, and
their diagonals (the item start positions they imply) agree to within ``k`` bytes. Shared n-grams are
therefore counted in diagonal bands (Rasmussen, Stoye and Myers, 2006), first coarsely and then
exactly for the bands with enough hits.
"""

import numpy as np

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
)

_LONGEST_GRAM = 16
_LEAST_BAND = 8
_HASHED_AT_ONCE = 1 << 14
_COUNTED_AT_ONCE = 1 << 18
# A text chunk with more n-gram hits than this skips counting and passes the filter in full.
_MOST_HITS = 1 << 21


class NGramFilter:
    """An n-gram index over items of similar length, each with an edit limit in ``max_edits``."""

    def __init__(self, items: list[bytes], max_edits: list[int]):
        sizes = np.array([len(item) for item in items])
        edits = np.array(max_edits)
        # Longer n-grams yield fewer hits, but fewer survive edits to tell a true match from noise.
        self._gram = int(
            np.clip(((0.85 * sizes - 2) // (edits + 1)).min(), 1, _LONGEST_GRAM)
        )
        self._edits, self._needed = edits, sizes + 1 - self._gram * (edits + 1)
        self._longest = int((sizes + edits).max())
        self._band = max(max(max_edits) + 1, _LEAST_BAND)
        step_budget = _COUNTED_AT_ONCE * self._band // len(items)
        self._step = max(min(step_budget, _HASHED_AT_ONCE), self._longest)
        self._bands = (self._step + 2 * self._longest) // self._band + 2
        self._table_bits = int(8 * sizes.sum()).bit_length()

        gram_counts = sizes + 1 - self._gram
        item = lengths_to_parent_indices(gram_counts)
        offset = ranges(np.zeros_like(gram_counts), gram_counts)
        hashes = self._hashes(np.frombuffer(b"".join(items), np.uint8))
        hashes = hashes[lengths_to_offsets(sizes)[item] + offset]
        self._bounds = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self._table_bits)
        )
        # Adding a shift to a text position gives the diagonal within that item's row of bands.
        self._shifts = (item * self._bands * self._band + self._longest - offset)[
            hashes.argsort()
        ]

    def passing(self, data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the ``starts`` whose ``width``-byte window may lie in an approximate match."""
        candidates = [np.empty(0, np.int64)]
        for offset in range(0, len(data), self._step):
            candidates.append(
                offset
                + self._origins(data[offset : offset + self._step + self._longest])
            )
        # Edits shift either end of a match by less than a band, and a window may overhang as much.
        range_starts = np.sort(np.concatenate(candidates)) - self._band
        range_length = 2 * self._band + self._longest - width
        range_indices = np.searchsorted(range_starts, starts, side="right")
        return starts[starts < np.append(0, range_starts + range_length)[range_indices]]

    def _origins(self, data: np.ndarray) -> np.ndarray:
        """Return the candidate item start positions that are supported by enough n-gram hits."""
        hashes = self._hashes(data)
        bucket_starts = self._bounds.take(hashes)
        hits = self._bounds[1:].take(hashes) - bucket_starts
        if hits.sum() > _MOST_HITS:
            return np.arange(-self._band, len(data))
        positions = np.flatnonzero(hits > 0)
        grams = ranges(bucket_starts[positions], hits := hits[positions])
        diagonals = self._shifts.take(grams) + np.repeat(positions, hits)
        candidate_hits = self._in_full_bands(diagonals // self._band)
        diagonals = self._agreed(grams[candidate_hits], diagonals[candidate_hits])
        return diagonals % (self._bands * self._band) - self._longest

    def _in_full_bands(self, bands: np.ndarray) -> np.ndarray:
        """Return the indices of hits whose band plus an adjacent one meets the item's threshold."""
        counts = np.bincount(bands, minlength=len(self._needed) * self._bands + 1)
        pair_counts = (counts[:-1] + counts[1:]).reshape(-1, self._bands)
        meets_threshold = (pair_counts >= self._needed[:, None]).ravel()
        return np.flatnonzero(
            (meets_threshold | np.roll(meets_threshold, 1)).take(bands)
        )

    def _agreed(self, grams: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Return the diagonals with enough distinct n-grams within the item's edit limit."""
        order = np.argsort(grams, kind="stable")
        grams, diagonals = grams[order], diagonals[order]
        # A hit covers the diagonals from ``starts`` to its own. Count each n-gram once per diagonal.
        starts = diagonals - self._edits[diagonals // (self._bands * self._band)]
        starts = np.where(
            run_start_mask(grams), starts, np.maximum(starts, np.roll(diagonals, 1) + 1)
        )
        starts = np.sort(starts)
        diagonals = np.sort(diagonals)
        counts = np.searchsorted(starts, diagonals, side="right") - np.arange(
            len(diagonals)
        )
        return diagonals[
            counts >= self._needed[diagonals // (self._bands * self._band)]
        ]

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        words = sliding_uint64(data)
        num_grams = max(len(data) - self._gram + 1, 0)
        if self._gram > 8:
            hashes = words[:num_grams] * GOLDEN_RATIO_64
            hashes ^= words[self._gram - 8 :][:num_grams]
        else:
            hashes = words[:num_grams] & np.uint64(256**self._gram - 1)
        hashes *= GOLDEN_RATIO_64
        hashes >>= 64 - self._table_bits
        return hashes.view(np.int64)
