"""LSH index for approximate matching of benchmark items in text under edit distance.

The CGK random-walk embedding (Chakraborty, Goldenberg and Koucký, 2016) maps a small edit distance
to a small Hamming distance. Sampling symbols of the embedding gives hash keys on which similar
strings collide (Zhang and Zhang, "EmbedJoin", 2017). A single walk has low recall, so walks are
added until matches at the maximum allowed edit distance reach the target recall.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    flatten_normalized_text,
    ranges,
)

MAX_WIDTH = 256
MAX_WALKS = 64

_SPACE = ord(" ")
_NUM_HASH_TABLES = 16
_SAMPLED_SYMBOLS = 8
_TRIALS = 400
# Words in space-delimited text are rarely longer than this, so few windows start mid-word.
_MAX_GAP = 16
_WINDOW_BATCH_SIZE = 4096


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space. Return bytes and offsets."""
    data, offsets = flatten_normalized_text(texts)
    data = np.insert(data, offsets, _SPACE)
    is_space = data == _SPACE
    is_extra_space = is_space[1:] & is_space[:-1]
    offsets = offsets + np.arange(len(offsets))
    return data[1:][~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def window_starts(data: np.ndarray, gap: int) -> np.ndarray:
    """Return the window start positions in normalized text.

    Word starts come first, then mid-word characters more than ``gap`` bytes before the next word.
    """
    offsets = np.append(0, np.flatnonzero(data == _SPACE) + 1)
    word_starts = offsets[:-1]
    excess_lengths = np.diff(offsets) - (gap + 1)
    long_words = np.flatnonzero(excess_lengths > 0)
    inner_starts = ranges(word_starts[long_words] + 1, excess_lengths[long_words])
    is_char_start = (data[inner_starts] & 0xC0 != 0x80) & (data[inner_starts] != _SPACE)
    return np.concatenate([word_starts, inner_starts[is_char_start]])


def embed(windows: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Compute the CGK embedding of each row of bytes.

    Each step emits the current byte and advances if the step's random bit for that byte is set.
    ``moves`` has one row of 256 bits per step. Windows are zero-padded at the end. The result has
    one row per step and one column per window.
    """
    num_windows, width = windows.shape
    padded = np.zeros((num_windows, max(width, len(moves))), np.uint8)
    padded[:, :width] = windows
    data = padded.ravel()
    positions = np.arange(num_windows) * padded.shape[1]
    embeddings = np.empty((len(moves), num_windows), np.uint8)
    for symbols, step_bits in zip(embeddings, moves):
        data.take(positions, out=symbols, mode="clip")
        positions += step_bits.take(symbols)
    return embeddings


def min_substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999)."""
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        match_mask = match_masks[byte]
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = diag_zero & h_pos & mask
    return min_distance


@dataclass
class SizeClass:
    """Items of similar length, indexed by their ``width``-byte windows at ``window_starts``.

    Every item is at least ``gap`` bytes longer than a window, so an exact match shares a window
    with the item no matter where it starts in the text.
    ``recall`` is measured on trial copies mutated with the maximum allowed number of edits.
    """

    items: list[bytes]
    allowed: list[int]
    width: int
    gap: int
    recall: float = 0.0
    _walks: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    _entries: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(
        cls, items: list[bytes], edit_ratio: float, recall: float, seed: int
    ) -> "SizeClass":
        """Index normalized items, adding walks until ``recall`` or ``MAX_WALKS`` is reached."""
        min_length = min(map(len, items))
        width = min(math.ceil(0.8 * min_length), MAX_WIDTH)
        gap = min(min_length - width, _MAX_GAP)
        index = cls(items, [int(edit_ratio * len(item)) for item in items], width, gap)
        rng = np.random.default_rng([seed, width])
        data, starts, item_indices, item_offsets = _extract_windows(items, width, gap)
        trial_items = rng.integers(len(items), size=_TRIALS)
        # Testing only a prefix is conservative: the full item just has more windows to match on.
        copies = [
            _apply_random_edits(items[i][: 2 * MAX_WIDTH], edit_ratio, rng)
            for i in trial_items
        ]
        # A match may start mid-word, so prefix each trial copy with a letter.
        copies = [b"x" + copy for copy in copies]
        trial_data, trial_starts, trial_ids, _ = _extract_windows(copies, width, gap)
        missed = np.ones(_TRIALS, bool)
        while index.recall < recall and len(index._walks) < MAX_WALKS:
            moves = rng.integers(2, size=(2 * width, 256), dtype=np.uint8)
            sample_positions = rng.integers(
                2 * width, size=_NUM_HASH_TABLES * _SAMPLED_SYMBOLS
            )
            keys = _compute_lsh_keys(data, starts, width, moves, sample_positions)
            entries = np.stack(
                [
                    keys,
                    np.repeat(item_indices, _NUM_HASH_TABLES),
                    np.repeat(item_offsets, _NUM_HASH_TABLES),
                ]
            )
            index._walks.append((moves, sample_positions))
            index._entries.append(entries[:, np.argsort(keys)].copy(order="C"))
            trial_starts = trial_starts[missed[trial_ids]]
            trial_ids = trial_ids[missed[trial_ids]]
            hit_windows, hit_items, _ = index._collisions(trial_data, trial_starts, -1)
            missed[
                trial_ids[hit_windows][hit_items == trial_items[trial_ids[hit_windows]]]
            ] = False
            index.recall = 1 - missed.mean()
        return index

    def candidates(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one column per LSH collision: window start, item index and offset in the item."""
        collisions = [np.empty((3, 0), np.int64)]
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            for walk_idx in range(len(self._walks)):
                window_indices, item_indices, item_offsets = self._collisions(
                    data, batch_starts, walk_idx
                )
                collisions.append(
                    np.stack([batch_starts[window_indices], item_indices, item_offsets])
                )
        return np.hstack(collisions)

    def _collisions(
        self, data: np.ndarray, starts: np.ndarray, walk_idx: int
    ) -> list[np.ndarray]:
        keys = _compute_lsh_keys(data, starts, self.width, *self._walks[walk_idx])
        entries = self._entries[walk_idx]
        bucket_starts = np.searchsorted(entries[0], keys)
        hits = np.flatnonzero(entries[0].take(bucket_starts, mode="clip") == keys)
        counts = (
            np.searchsorted(entries[0], keys[hits], side="right") - bucket_starts[hits]
        )
        return [
            np.repeat(hits // _NUM_HASH_TABLES, counts),
            *entries[1:, ranges(bucket_starts[hits], counts)],
        ]


def _extract_windows(
    texts: list[bytes], width: int, gap: int
) -> tuple[np.ndarray, ...]:
    """Return the space-joined texts and each full window's start, text index and offset in its text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    starts = window_starts(data, gap)
    offsets = lengths_to_offsets(lengths)
    text_indices = lengths_to_parent_indices(lengths)[starts]
    in_bounds = starts + width < offsets[text_indices + 1]
    return (
        data,
        starts[in_bounds],
        text_indices[in_bounds],
        (starts - offsets[text_indices])[in_bounds],
    )


def _compute_lsh_keys(
    data: np.ndarray,
    starts: np.ndarray,
    width: int,
    moves: np.ndarray,
    sample_positions: np.ndarray,
) -> np.ndarray:
    """Return each window's key in every hash table of one walk, flattened in window order."""
    windows = data.take(starts[:, None] + np.arange(width), mode="clip")
    signatures = np.ascontiguousarray(embed(windows, moves)[sample_positions].T).view(
        np.uint64
    )
    return (
        (
            mix64(signatures)
            + np.arange(_NUM_HASH_TABLES, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        .view(np.int64)
        .ravel()
    )


def _apply_random_edits(
    item: bytes, edit_ratio: float, rng: np.random.Generator
) -> bytes:
    """Return a copy with the maximum allowed random insertions, deletions and substitutions."""
    mutated = bytearray(item)
    for target, source, op in rng.integers(
        2**30, size=(int(edit_ratio * len(item)), 3)
    ):
        position = target % len(mutated)
        new_byte = item[source % len(item) :][:1]
        mutated[position : position + (op % 3 > 0)] = new_byte if op % 3 < 2 else b""
    return bytes(mutated)
