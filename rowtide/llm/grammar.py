"""Re-Pair grammar compression of token ids, with random-access decoding.

Follows Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000): repeatedly replace a
frequent pair of adjacent symbols with a new symbol. To allow vectorization, each pass here replaces
all pairs close to the highest frequency at once.
"""

import struct
from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
)

# Two symbols and a position have to fit in 64 bits.
MAX_IDS = 1 << 19
_POSITION_BITS, _SYMBOL_BITS = 20, 22

# A rule costs four symbols of storage and saves one per use.
_MIN_PAIR_FREQUENCY = 5
_FREQUENCY_STEP = 6
# Lower the frequency threshold when a pass shortens the sequence by no more than this fraction.
_MIN_GAIN = 0.02
_UNCOUNTED = np.iinfo(np.int32).max
_HEADER_FORMAT = "<III"


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence``. Symbols below ``terminals`` are token ids; the rest refer to rules.

    Rule ``n`` is the pair that symbol ``terminals + n`` replaces, and ``lengths[n]`` is the number
    of token ids it expands to.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress up to ``MAX_IDS`` token ids."""
        terminals = int(ids.max(initial=0)) + 1
        if len(ids) > MAX_IDS or terminals + MAX_IDS > 1 << _SYMBOL_BITS:
            raise ValueError(
                "There are too many ids for one grammar, or an id is too large."
            )
        sequence = ids.astype(np.uint32)
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(terminals, np.uint32)
        # Upper bound on the frequency of the pair at each position. Existing pairs only get rarer,
        # so a pair is recounted only once the threshold has dropped to its bound.
        frequency_bounds = np.full(len(ids), _UNCOUNTED, np.int32)
        min_frequency = max(len(ids) // 4096, _MIN_PAIR_FREQUENCY)
        while True:
            positions, pair_indices, pairs = _select_replacements(
                sequence, frequency_bounds, min_frequency
            )
            sequence[positions] = len(lengths) + pair_indices
            rules.append(pairs)
            lengths = np.append(lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]])
            frequency_bounds[positions] = frequency_bounds[positions - 1] = _UNCOUNTED
            keep = np.ones(len(sequence), bool)
            keep[positions + 1] = False
            keep = np.flatnonzero(keep)
            sequence = sequence[keep]
            frequency_bounds = frequency_bounds[keep]
            if min_frequency == _MIN_PAIR_FREQUENCY and not len(pairs):
                return cls(
                    terminals, np.concatenate(rules), lengths[terminals:], sequence
                )
            if len(positions) <= _MIN_GAIN * len(sequence):
                min_frequency = max(
                    min_frequency // _FREQUENCY_STEP, _MIN_PAIR_FREQUENCY
                )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        lengths = np.append(np.ones(self.terminals, np.int64), self.lengths)
        ends = np.cumsum(lengths[self.sequence])
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        symbols = self.sequence[first : last + 1].astype(np.int64)
        base_offset = ends[first] - lengths[symbols[0]]
        positions = ends[first : last + 1] - lengths[symbols] - base_offset
        ids = np.empty(ends[last] - base_offset, "<u4")
        left_children, right_children = self.rules.T.astype(np.int64, order="C")
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            rule_indices = symbols[nonterminals] - self.terminals
            positions = positions[nonterminals]
            left = left_children[rule_indices]
            symbols = np.concatenate([left, right_children[rule_indices]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - base_offset : stop - base_offset]

    def to_bytes(self) -> bytes:
        """Serialize as a header of three counts, then lengths, rules and sequence (little-endian)."""
        dtype = _symbol_dtype(self.terminals + len(self.rules))
        parts = (
            self.lengths.astype("<u4"),
            self.rules.astype(dtype),
            self.sequence.astype(dtype),
        )
        header = struct.pack(
            _HEADER_FORMAT, self.terminals, len(self.rules), len(self.sequence)
        )
        return header + b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar written by ``to_bytes``."""
        terminals, num_rules, sequence_length = struct.unpack_from(_HEADER_FORMAT, data)
        body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
        dtype = _symbol_dtype(terminals + num_rules)
        lengths = np.frombuffer(body, "<u4", num_rules)
        symbols = np.frombuffer(
            body, dtype, 2 * num_rules + sequence_length, lengths.nbytes
        )
        return cls(
            terminals,
            symbols[: 2 * num_rules].reshape(-1, 2),
            lengths,
            symbols[2 * num_rules :],
        )


def _symbol_dtype(num_symbols: int) -> str:
    return "<u2" if num_symbols <= 2**16 else "<u4"


def _select_replacements(
    sequence: np.ndarray, frequency_bounds: np.ndarray, min_frequency: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select non-overlapping occurrences of the pairs that appear at least ``min_frequency`` times.

    Returns the positions, the pair index at each position, and the pairs. Updates
    ``frequency_bounds`` in place.
    """
    positions = np.flatnonzero(frequency_bounds[:-1] >= min_frequency)
    packed = sequence[positions].astype(np.uint64) << _SYMBOL_BITS
    packed |= sequence[1:][positions]
    packed <<= _POSITION_BITS
    packed |= positions.view(np.uint64)
    packed.sort()
    positions = (packed & (1 << _POSITION_BITS) - 1).view(np.int64)
    packed >>= _POSITION_BITS
    runs = run_offsets(packed)
    counts = np.diff(runs).astype(np.int32)
    frequency_bounds[positions] = frequencies = np.repeat(counts, counts)
    frequent = np.flatnonzero(counts >= min_frequency)
    pairs = packed[runs[frequent]]
    counts = counts[frequent]
    positions = positions[frequencies >= min_frequency]

    # When pairs overlap, prefer the more frequent one. A hash breaks ties consistently.
    pair_ranks = (
        np.argsort(np.lexsort((pairs * GOLDEN_RATIO_64, counts))).astype(np.int32) + 1
    )
    # All pairs in a run of one symbol are identical, so select alternating positions.
    candidate_ranks = (
        np.repeat(pair_ranks << 1, counts) | positions.astype(np.int32) & 1
    )
    position_ranks = np.zeros(len(sequence) + 1, np.int32)
    position_ranks[1:][positions] = candidate_ranks
    is_selected = (
        candidate_ranks > np.maximum(position_ranks[:-2], position_ranks[2:])[positions]
    )

    use_counts = np.add.reduceat(
        is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int32
    )
    is_rule = use_counts >= _MIN_PAIR_FREQUENCY
    rules = np.stack(np.divmod(pairs[is_rule], 1 << _SYMBOL_BITS), axis=1).astype(
        np.uint32
    )
    return (
        positions[np.flatnonzero(is_selected & np.repeat(is_rule, counts))],
        lengths_to_parent_indices(use_counts[is_rule]),
        rules,
    )
