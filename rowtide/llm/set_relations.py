"""Two similarity join optimizations that exploit relations between sets.

Both are from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
Index-level skipping prunes blocks of a posting list by token position. Answer-level skipping
derives a set's results from those of a very similar set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    lengths_to_parent_indices,
    slice_by_weight,
    ranges,
    run_offsets,
    run_start_mask,
)

FAMILY_SCHEMA = (
    "members array<struct<digest: binary, id: long, copies: long, size: long>>, "
    "tokens array<long>, changed_member array<int>, changed_token array<int>"
)

_PAIR_BATCH_SIZE = 1 << 20
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Family:
    """A group of similar sets, delta-encoded against the first one (the leader).

    ``tokens`` holds the leader's tokens followed by all other tokens. Each delta pairs a member
    (``changed_member``) with an index into ``tokens`` (``changed_token``). It is a deletion if the
    token belongs to the leader, and an insertion otherwise.
    """

    members: pa.RecordBatch
    tokens: np.ndarray
    changed_member: np.ndarray
    changed_token: np.ndarray

    @classmethod
    def of(
        cls, members: pa.RecordBatch, hashes: np.ndarray, bounds: np.ndarray
    ) -> "Family":
        """Build a family from its members and their sorted token sets."""
        leader = hashes[bounds[0] : bounds[1]]
        deltas = [
            np.setxor1d(leader, hashes[a:b], True) for a, b in pairwise(bounds.tolist())
        ]
        delta_tokens = np.concatenate(deltas)
        token_idx = np.searchsorted(leader, delta_tokens)
        is_insertion = leader.take(token_idx, mode="clip") != delta_tokens
        inserted_tokens, inverse_idx = np.unique(
            delta_tokens[is_insertion], return_inverse=True
        )
        token_idx[is_insertion] = len(leader) + inverse_idx
        changed_member = lengths_to_parent_indices(
            [len(delta) for delta in deltas]
        ).astype(np.int32)
        return cls(
            members,
            np.append(leader, inserted_tokens),
            changed_member,
            token_idx.astype(np.int32),
        )

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Family":
        """Deserialize a family from a struct matching ``FAMILY_SCHEMA``."""
        members, *arrays = (field.values for field in row.values())
        return cls(
            pa.RecordBatch.from_struct_array(members),
            *(array.to_numpy() for array in arrays)
        )

    def fields(self) -> list[pa.Array]:
        """Return the field values as Arrow arrays in ``FAMILY_SCHEMA`` order."""
        arrays = self.tokens, self.changed_member, self.changed_token
        return [self.members.to_struct_array(), *map(pa.array, arrays)]

    @property
    def sizes(self) -> np.ndarray:
        """The token count of each member."""
        return self.members["size"].to_numpy()

    def prefixes(self, shared_tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return (token, set size, minimum position) rows for tokens in any member's prefix.

        ``shared_tokens`` lists the tokens that also occur in other families, rarest first. All
        other tokens sort before them within a set, and are omitted because they cannot match.
        """
        sort_order = np.argsort(self.tokens)
        token_idx = sort_order[
            np.searchsorted(self.tokens, shared_tokens, sorter=sort_order)
        ]
        sizes = self.sizes
        member_idx, column_idx, _ = self._changes_among(token_idx)
        entries = []
        for i, size in enumerate(sizes.tolist()):
            has_token = token_idx < sizes[0]
            has_token[column_idx[member_idx == i]] ^= True
            tokens = shared_tokens[has_token]
            positions = np.arange(
                size - len(tokens), size - min_overlap(size, threshold) + 1
            )
            entries.append(
                [tokens[: len(positions)], np.full_like(positions, size), positions]
            )
        entries = np.concatenate(entries, axis=1)
        entries = entries[:, np.lexsort(entries[::-1])]
        return entries[:, run_start_mask(entries[0], entries[1])].T

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the pairwise intersection sizes between members of this family and ``other``.

        Only the two leaders are intersected. This leader's overlaps are derived from the other
        family's deltas, and each member's overlaps from the leader's plus its own deltas.
        """
        _, left_idx, right_idx = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        in_left_leader = left_idx < self.sizes[0]
        in_right_leader = right_idx < other.sizes[0]
        left_deltas = self._changes_among(left_idx)
        right_deltas = other._changes_among(right_idx)
        num_rows = len(self.members)
        num_cols = len(other.members)
        leader_overlaps = (in_left_leader & in_right_leader).sum() + _overlap_deltas(
            right_deltas, in_left_leader, num_cols
        )
        overlaps = (
            leader_overlaps
            + _overlap_deltas(left_deltas, in_right_leader, num_rows)[:, None]
        )
        shared_columns = np.intersect1d(left_deltas[1], right_deltas[1])
        for start in range(0, len(shared_columns), _COLUMN_BATCH_SIZE):
            column_batch = shared_columns[start : start + _COLUMN_BATCH_SIZE]
            product = (
                _to_dense_matrix(left_deltas, column_batch, num_rows)
                @ _to_dense_matrix(right_deltas, column_batch, num_cols).T
            )
            overlaps += product.astype(np.int64)
        return overlaps

    def _changes_among(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the member, position in ``token_idx`` and sign of each delta for those tokens."""
        token_to_column = np.full(len(self.tokens), -1)
        token_to_column[token_idx] = np.arange(len(token_idx))
        sign = np.where(self.changed_token < self.sizes[0], -1, 1)
        deltas = np.stack(
            [self.changed_member, token_to_column[self.changed_token], sign]
        )
        return deltas[:, deltas[1] >= 0]


def _overlap_deltas(
    deltas: np.ndarray, has_token: np.ndarray, num_members: int
) -> np.ndarray:
    """Return each member's net change in overlap with the set given by the ``has_token`` mask."""
    member_idx, column_idx, sign = deltas
    return np.bincount(member_idx, sign * has_token[column_idx], num_members).astype(
        np.int64
    )


def _to_dense_matrix(
    deltas: np.ndarray, columns: np.ndarray, num_members: int
) -> np.ndarray:
    member_idx, column_idx, sign = deltas[:, np.isin(deltas[1], columns)]
    matrix = np.zeros((num_members, len(columns)), np.float32)
    matrix[member_idx, np.searchsorted(columns, column_idx)] = sign
    return matrix


def min_overlap(size: int | np.ndarray, ratio: Fraction) -> int | np.ndarray:
    """Return ``ceil(size * ratio)`` without floating-point error."""
    return -(-size * ratio.numerator // ratio.denominator)


def iter_candidate_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of entry pairs that share a posting list and could be similar.

    Entries must be sorted by list ID, set size and position, so each list consists of blocks with
    equal set size. Each entry probes the blocks that pass the length filter. Once an entry in a
    block fails the position filter, all later ones would fail too and are skipped.
    """
    bounds = run_offsets(list_ids, sizes)
    block_ids = lengths_to_parent_indices(np.diff(bounds))
    block_starts = bounds[:-1]
    block_keys = list_ids[block_starts] << 32 | sizes[block_starts]
    entry_keys = block_ids << 32 | positions
    first_block = np.searchsorted(
        block_keys, list_ids << 32 | min_overlap(sizes, threshold)
    )
    entry_idx = np.arange(len(sizes))
    for batch_slice in slice_by_weight(
        entry_idx - block_starts[first_block] + 1, _PAIR_BATCH_SIZE
    ):
        block_counts = block_ids[batch_slice] - first_block[batch_slice] + 1
        probe_idx = np.repeat(entry_idx[batch_slice], block_counts)
        probed_blocks = ranges(first_block[batch_slice], block_counts)
        starts = block_starts[probed_blocks]
        required_overlap = min_overlap(
            sizes[probe_idx] + sizes[starts], threshold / (1 + threshold)
        )
        stops = np.searchsorted(
            entry_keys,
            (probed_blocks << 32) + sizes[starts] - required_overlap,
            side="right",
        )
        candidate_counts = (np.minimum(stops, probe_idx) - starts) * (
            sizes[probe_idx] - positions[probe_idx] >= required_overlap
        )
        yield np.repeat(probe_idx, candidate_counts), ranges(starts, candidate_counts)
