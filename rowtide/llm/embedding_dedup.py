"""Near-duplicate detection for embeddings, prefiltered by binary codes of randomly rotated vectors.

Quantization follows Gao and Long, "RaBitQ" (2024): a unit vector is encoded as one sign bit per
rotated coordinate plus a correction factor, which give an unbiased estimate of any inner product
with it and an error bound. Only pairs whose upper bound reaches the threshold are compared exactly.

Candidate pairs come from cross-polytope LSH (Andoni et al., 2015). The bucket count grows with the
input, and hash tables are added until a pair at the threshold collides with the target probability.
"""

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    exists,
    first,
    forall,
    lit,
    lpad,
    posexplode,
    unhex,
    when,
    xxhash64,
)

from rowtide.llm.arrays import (
    Batches,
    to_binary_array,
    iter_groups,
    to_list_array,
    mix64,
)
from rowtide.llm.frames import assign_pair_tiles
from rowtide.llm.links import LINK_SUMMARY_SCHEMA, summarize_links, with_components
from rowtide.session import truncate_lineage, scratch

_MIN_CODE_BITS = 64
_MAX_DIRECTIONS = 512
_TRIAL_PAIRS = 4000
_ENCODED_SCHEMA = "code binary, factor float, buckets array<long>"


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    confidence: float = 4.5,
    bucket_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` for every row. Other columns are ignored. Every link is verified in double
    precision. A pair at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. The prefilter tolerates underestimates of ``confidence`` standard errors.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. A row with a null id has no links and a null component,
    and is kept. Duplicate rows link to each other, and an empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = (
        lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in (0, 1)
    )
    digest = when(is_valid, unhex(concat(*hash_parts))).alias("digest")
    hashed_df = vectors.select(
        col("vec_id").cast("long").alias("id"), digest, "embedding"
    )
    agg_exprs = F.min("id").alias("id"), count("*").alias("copies")
    unique_vectors = hashed_df.filter("digest IS NOT NULL").groupBy("digest")
    unique_vectors = unique_vectors.agg(
        *agg_exprs, first("embedding").alias("embedding")
    )
    hashing = Hashing.tuned(vectors.count() / bucket_size, threshold, recall, seed)
    schema = f"{unique_vectors.schema.toDDL()}, {_ENCODED_SCHEMA}"
    with scratch(
        unique_vectors.mapInArrow(partial(_encode_batches, hashing), schema)
    ) as encoded_df:
        bucket_entries = encoded_df.select(
            "*", posexplode("buckets").alias("table", "bucket")
        )
        tiles = assign_pair_tiles(
            bucket_entries, "bucket", col("digest"), 2 * bucket_size
        )
        summarize_tiles = partial(_summarize_tile_links, threshold, confidence, seed)
        link_summaries = truncate_lineage(
            tiles.mapInArrow(summarize_tiles, LINK_SUMMARY_SCHEMA)
        )
        unique_vectors = truncate_lineage(encoded_df.select("digest", "id", "copies"))
    is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
    components = with_components(
        hashed_df.drop("embedding"), unique_vectors, link_summaries
    )
    return components.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_kept
    )


def rotation(seed: int, dimensions: int) -> np.ndarray:
    """Return a uniformly random rotation matrix with one output dimension per code bit."""
    num_bits = max(8 * math.ceil(dimensions / 8), _MIN_CODE_BITS)
    gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
        (num_bits, dimensions)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def quantize(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize rotated unit vectors to packed sign bits and correction factors.

    Each factor is the cosine similarity between a vector and its sign vector.
    """
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors.astype(np.float32)


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates between each quantized vector and each rotated unit vector."""
    signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
    return (signs / (factors[:, None] * math.sqrt(signs.shape[1]))) @ rotated.astype(
        np.float32
    ).T


def standard_error(factors: np.ndarray, num_bits: int, cosine: float) -> np.ndarray:
    """Return the standard error of each quantized vector's estimates at true similarity ``cosine``."""
    return np.sqrt(np.maximum(1 / factors**2 - 1, 0) * (1 - cosine**2) / (num_bits - 1))


@dataclass(frozen=True)
class Hashing:
    """Cross-polytope LSH with ``tables`` hash tables.

    A bucket key combines ``depth`` hashes, each the nearest of ``directions`` random directions.
    """

    tables: int
    depth: int
    directions: int
    seed: int

    @classmethod
    def tuned(
        cls, num_buckets: float, cosine: float, recall: float, seed: int
    ) -> "Hashing":
        """Tune for ``num_buckets`` so that a pair at ``cosine`` collides with probability ``recall``."""
        if num_buckets <= 4:
            return cls(1, 0, 1, seed)
        depth = math.ceil(math.log(num_buckets, 2 * _MAX_DIRECTIONS))
        num_directions = math.ceil(num_buckets ** (1 / depth) / 2)
        # Projections of two unit vectors are Gaussian, with correlation equal to their cosine.
        left_proj, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, num_directions)
        )
        right_proj = cosine * left_proj + math.sqrt(1 - cosine**2) * noise
        collision_prob = (
            _nearest_direction(left_proj) == _nearest_direction(right_proj)
        ).sum().clip(1) / (_TRIAL_PAIRS + 1)
        num_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(collision_prob**depth))
        )
        return cls(num_tables, depth, num_directions, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table. Keys are distinct across tables and dimensions."""
        num_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions, self.tables])
        keys = np.tile(
            np.arange(self.tables, dtype=np.uint64) << 32 | dimensions, (num_vectors, 1)
        )
        for table_idx in list(range(self.tables)) * self.depth:
            nearest = _nearest_direction(
                unit_vectors @ rng.standard_normal((dimensions, self.directions))
            )
            keys[:, table_idx] = mix64(keys[:, table_idx]) + nearest.astype(np.uint64)
        return keys.view(np.int64)


def _nearest_direction(projections: np.ndarray) -> np.ndarray:
    """Return the index and sign of each row's largest absolute projection, encoded as one integer."""
    max_indices = np.abs(projections).argmax(axis=1)
    return 2 * max_indices + (projections[np.arange(len(max_indices)), max_indices] > 0)


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _rescale_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two so squaring cannot overflow."""
    vectors = _to_matrix(batch["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = _rescale_vectors(batch)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode_batches(hashing: Hashing, batches: Batches) -> Batches:
    get_rotation = cache(partial(rotation, hashing.seed))
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            sub_batch = batch.filter(lengths == dimensions)
            unit_vectors = _to_unit_vectors(sub_batch)
            row_offsets = np.arange(len(sub_batch) + 1)
            codes, factors = quantize(unit_vectors @ get_rotation(dimensions))
            buckets = to_list_array(
                hashing.buckets(unit_vectors).ravel(), row_offsets * hashing.tables
            )
            sub_batch = sub_batch.append_column(
                "code", to_binary_array(codes.ravel(), row_offsets * codes.shape[1])
            )
            yield sub_batch.append_column("factor", pa.array(factors)).append_column(
                "buckets", buckets
            )


def _summarize_tile_links(
    threshold: float, confidence: float, seed: int, batches: Batches
) -> Batches:
    get_rotation = cache(partial(rotation, seed))
    for tile in iter_groups(batches, "bucket", "low", "high"):
        low, high, table_idx = (
            tile[name][0].as_py() for name in ("low", "high", "table")
        )
        left, right = (
            tile.filter(tile["slice"].to_numpy() == slice_id)
            for slice_id in (low, high)
        )
        if not len(left) or not len(right):
            continue
        unit_vectors = _to_unit_vectors(right)
        codes = np.frombuffer(b"".join(left["code"].to_pylist()), np.uint8).reshape(
            len(left), -1
        )
        factors = left["factor"].to_numpy()
        estimates = estimate_cosines(
            codes, factors, unit_vectors @ get_rotation(unit_vectors.shape[1])
        )
        # The last term allows for float32 rounding error.
        margins = (
            confidence * standard_error(factors, 8 * codes.shape[1], threshold) + 1e-4
        )
        is_candidate = estimates >= (threshold - margins)[:, None]
        is_candidate = np.triu(is_candidate, 1) if low == high else is_candidate
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        if left_mask.any():
            left = left.filter(left_mask)
            right = right.filter(right_mask)
            is_linked = is_candidate[left_mask][:, right_mask] & _verify_new_links(
                left, right, table_idx, threshold
            )
            yield summarize_links(left, right, is_linked)


def _verify_new_links(
    left: pa.RecordBatch, right: pa.RecordBatch, table_idx: int, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose exact cosine similarity reaches ``threshold``.

    Pairs that already collided in an earlier hash table are excluded.
    """
    left_vectors = _rescale_vectors(left)
    right_vectors = _rescale_vectors(right)
    norms = np.sqrt(
        np.outer((left_vectors**2).sum(axis=1), (right_vectors**2).sum(axis=1))
    )
    is_linked = left_vectors @ right_vectors.T / norms >= threshold
    for left_buckets, right_buckets in zip(
        _to_matrix(left["buckets"]).T[:table_idx], _to_matrix(right["buckets"]).T
    ):
        is_linked &= left_buckets[:, None] != right_buckets
    return is_linked
