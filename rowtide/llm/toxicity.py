"""Compression-based toxicity classification using two Zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text, and each window is scored by the
ratio of its compressed sizes. Most of a toxic document is benign, so the toxic dictionary is trained
only on words that predict the label. For the same reason, a window is a single word and a document
is scored on its most toxic windows, so that a few abusive words are not diluted by a long text.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    exp,
    lit,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_parent_indices,
    flatten_normalized_text,
    split_batches_by_bytes,
)
from rowtide.llm.frames import join_results, select_id_and_text
from rowtide.session import truncate_lineage

FEATURES = ("first_ratio", "second_ratio", "third_ratio", "log_windows")

_DICTIONARY_BYTES = 110_000
_COMPRESSION_LEVEL = 6
_TRAINING_WORDS = 8000
_MIN_TRAINING_WINDOWS = 64
# Delimit each window so its start can be matched, and pad it so it is long enough to compress.
_OPENING = b"<<<<"
_CLOSING = b" "
_FILLER = bytes(24)
# Longer words (e.g. in scripts without spaces) are split into windows of this size, 50% overlapping.
_WINDOW_BYTES = 32
_STEM_BYTES = range(4, 14)
_FALSE_POSITIVE_COST = 2
_MIN_EVIDENCE = 2
_MAX_RATIO = 4
_TEXT_BATCH_BYTES = 4 << 20
_WINDOW_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class Dictionaries:
    """One trained Zstandard dictionary per class, empty if the class has no examples."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, sample: pa.Table) -> "Dictionaries":
        """Train both dictionaries from a table with ``text`` and a boolean ``toxic`` label."""
        toxic_counts, non_toxic_counts = (
            Counter(chain.from_iterable(_iter_word_sets(sample, label)))
            for label in (True, False)
        )
        stem_costs = _find_candidate_stems(toxic_counts, non_toxic_counts)
        stems = _select_discriminative_stems(_iter_word_sets(sample, True), stem_costs)
        matched_counts = {
            w: count
            for w, count in toxic_counts.items()
            if (w + _CLOSING).startswith(stems)
        }
        return cls(
            _train_dictionary(matched_counts), _train_dictionary(non_toxic_counts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and logistic regression weights (bias first) for ``FEATURES``."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents as ``score_toxicity`` does, without retraining."""
        return _score_features(
            _extract_features(select_id_and_text(docs), self.dictionaries), self.weights
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = 24 << 20
) -> tuple[DataFrame, ToxicityModel]:
    """Train on ``labels`` (``doc_id``, ``toxic``) and score the full text of every document.

    Returns ``(scores, model)``, where ``scores`` has ``doc_id``, ``score``, ``predicted`` (1 if the
    score is at least 0.5) and ``text_hash`` for every input row. The dictionaries are trained on a
    hash-based sample of up to roughly ``sample_bytes`` of labeled text. The thresholds are
    calibrated on all labeled documents.

    Scores depend only on the text, so duplicate rows get the same score; null text is treated as
    empty. Null labels and ids are excluded from training, and an id with conflicting labels counts
    as toxic. With no labels, all documents are predicted non-toxic; with a single class, all are
    assigned that class. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    sample = _sample_training_texts(
        join_results(texts, doc_labels, "inner", doc_id=col("doc_id")), sample_bytes
    )
    dictionaries = Dictionaries.train(sample)
    features = truncate_lineage(_extract_features(texts, dictionaries))
    # Safe to collect: the features are rounded and bounded, which limits the number of groups.
    histogram = (
        features.join(doc_labels, "doc_id")
        .groupBy(*FEATURES, "toxic")
        .count()
        .collect()
    )
    weights = _calibrate(
        np.array(sorted(histogram), float).reshape(-1, len(FEATURES) + 2)
    )
    return _score_features(features, weights), ToxicityModel(dictionaries, weights)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts are toxic, preserving all columns."""
    toxic_docs = score_toxicity(docs, labels)[0].filter("predicted = 1")
    toxic_docs = toxic_docs.select(zeroifnull("doc_id").alias("doc_id"), "text_hash")
    text_hash = xxhash64(coalesce("text", lit("")))
    return join_results(
        docs, toxic_docs, "left_anti", doc_id=zeroifnull("doc_id"), text_hash=text_hash
    )


def _sample_training_texts(labeled: DataFrame, sample_bytes: int) -> pa.Table:
    """Sample distinct whole texts, allocating 25% of the bytes to toxic and 75% to non-toxic."""
    text_bytes = octet_length("text") + 1
    labeled = labeled.filter(text_bytes <= sample_bytes // 4)
    bytes_by_label = dict(labeled.groupBy("toxic").agg(F.sum(text_bytes)).collect())
    toxic_rate, non_toxic_rate = (
        sample_bytes / bytes_by_label.get(label, 1) for label in (True, False)
    )
    fraction = when(col("toxic"), toxic_rate / 4).otherwise(non_toxic_rate * 3 / 4)
    sampled = labeled.filter(xxhash64("text") / 2.0**64 + 0.5 <= fraction)
    return sampled.select("text", "toxic").distinct().toArrow()


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split texts into lowercase words as bytes. Each yields at least one word, possibly empty."""
    normalized = to_binary_array(*flatten_normalized_text(texts)).view(pa.string())
    return pc.ascii_split_whitespace(normalized).cast(pa.list_(pa.binary()))


def _iter_word_sets(sample: pa.Table, is_toxic: bool) -> Iterator[set[bytes]]:
    for batch in split_batches_by_bytes(
        sample.to_batches(), "text", _TEXT_BATCH_BYTES // 8
    ):
        texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
        yield from (set(np.asarray(words.values)) for words in _tokenize(texts))


def _find_candidate_stems(
    toxic_counts: Counter, non_toxic_counts: Counter
) -> dict[bytes, int]:
    """Return the false-positive cost of each word prefix whose toxic count outweighs that cost."""
    candidates = {}
    for size in _STEM_BYTES:
        support, costs = Counter(), Counter()
        for word, count in toxic_counts.items():
            if size <= len(word) + 1:
                support[(word + _CLOSING)[:size]] += count
        for word, count in non_toxic_counts.items():
            if (stem := (word + _CLOSING)[:size]) in support:
                costs[stem] += _FALSE_POSITIVE_COST * count
        candidates |= {
            s: costs[s] for s in support if support[s] - costs[s] >= _MIN_EVIDENCE
        }
    return candidates


def _select_discriminative_stems(
    toxic_docs: Iterable[set[bytes]], stem_costs: dict[bytes, int]
) -> tuple[bytes, ...]:
    """Select word prefixes that cover the toxic documents with few false positives.

    Each distinct word in a document counts for or against its stems. Stems are selected greedily,
    and a document is down-weighted each time it is covered. Otherwise, every rare word in a heavily
    duplicated toxic document would appear toxic.
    """
    docs_by_stem, doc_count = defaultdict(list), 0
    for doc_count, words in enumerate(toxic_docs, start=1):
        for word in words:
            for stem in stem_costs.keys() & {
                (word + _CLOSING)[:size] for size in _STEM_BYTES
            }:
                docs_by_stem[stem].append(doc_count - 1)
    heap = sorted(
        (stem_costs[stem] - len(docs), -len(stem), stem)
        for stem, docs in docs_by_stem.items()
    )
    doc_weights, selected = np.ones(doc_count), []
    while heap:
        priority, tiebreaker, stem = heapq.heappop(heap)
        gain = doc_weights[docs_by_stem[stem]].sum() - stem_costs[stem]
        if gain == -priority:
            selected.append(stem)
            doc_weights[docs_by_stem[stem]] /= 4
        elif gain >= _MIN_EVIDENCE:
            heapq.heappush(heap, (-gain, tiebreaker, stem))
    return tuple(selected)


def _windows(word: bytes) -> list[bytes]:
    stride = _WINDOW_BYTES // 2
    starts = range(0, max(len(word) - stride, 1), stride)
    return [
        _OPENING + word[start : start + _WINDOW_BYTES] + _CLOSING for start in starts
    ]


def _train_dictionary(counts: Mapping[bytes, int]) -> bytes:
    """Train on the most frequent words, deduplicated: the trainer stops early on runs of repeats."""
    words = heapq.nlargest(_TRAINING_WORDS, sorted(counts), counts.get)
    windows = [window for word in words for window in _windows(word)]
    if not windows:
        return b""
    # Cycle the windows: the trainer only keeps recurring content and needs a minimum sample count.
    samples = list(islice(cycle(windows), max(2 * len(windows), _MIN_TRAINING_WINDOWS)))
    options = {"k": 64, "d": 8, "level": _COMPRESSION_LEVEL, "split_point": 1.0}
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, **options).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=_DICTIONARY_BYTES,
        min_match=6,
        search_log=6,
    )
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=parameters)


def _extract_features(texts: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    schema = ", ".join(
        ["doc_id long, text_hash long", *(f"{name} double" for name in FEATURES)]
    )
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    return hashed.mapInArrow(partial(_extract_batch_features, dictionaries), schema)


def _extract_batch_features(dictionaries: Dictionaries, batches: Batches) -> Batches:
    """Yield each text's top three non-toxic/toxic compressed size ratios and log2 window count."""
    toxic = _build_compressor(dictionaries.toxic)
    non_toxic = _build_compressor(dictionaries.ordinary)
    # Exclude the fixed cost of compressing an empty window, which carries no signal.
    overhead = len(_build_compressor(b"").compress(_FILLER)) - 1

    @lru_cache(_WINDOW_CACHE_SIZE)
    def score_window(window: bytes) -> float:
        sizes = (
            len(compressor.compress(window + _FILLER)) - overhead
            for compressor in (non_toxic, toxic)
        )
        return max(next(sizes), 1) / max(next(sizes), 1)

    def score_word(word: bytes) -> float:
        if len(word) <= _WINDOW_BYTES:
            return score_window(_OPENING + word + _CLOSING)
        return max(map(score_window, _windows(word)))

    for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        words = _tokenize(batch["text"])
        encoded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        unique_word_ratios = np.fromiter(
            map(score_word, np.asarray(encoded.dictionary)), float
        )
        ratios = unique_word_ratios.clip(1, _MAX_RATIO).round(1)[
            encoded.indices.to_numpy()
        ]
        features = [
            *_top_k_ratios(ratios, offsets, 3),
            np.log2(np.diff(offsets)).round(),
        ]
        keys = {name: batch[name] for name in ("doc_id", "text_hash")}
        yield pa.record_batch(keys | dict(zip(FEATURES, features)))


def _top_k_ratios(ratios: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` ratios per text, one row per rank, padding missing values with 1."""
    indices = np.flatnonzero(ratios > 1)
    text_indices = lengths_to_parent_indices(np.diff(offsets))[indices]
    ratios = ratios[indices]
    ratios = ratios[np.lexsort((-ratios, text_indices))]
    rank = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    top_ratios = np.ones((k, len(offsets) - 1))
    top_ratios[rank[rank < k], text_indices[rank < k]] = ratios[rank < k]
    return top_ratios


def _calibrate(histogram: np.ndarray) -> tuple[float, ...]:
    """Fit a weakly L2-regularized logistic regression to rows of features, label and count."""
    features = histogram[:, :-2]
    labels = histogram[:, -2]
    counts = histogram[:, -1]
    if len(set(labels)) < 2:
        return (4.0 if labels.any() else -4.0, *[0.0] * len(FEATURES))
    design = np.column_stack([np.ones(len(histogram)), features])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1e-6] + [0.1] * len(FEATURES))
    for _ in range(100):
        probs = 0.5 + np.tanh(design @ weights / 2) / 2
        gradient = design.T @ (counts * (labels - probs)) - penalty @ weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + penalty
        weights += 0.5 * np.linalg.solve(hessian, gradient)
    return tuple(weights.tolist())


def _score_features(features: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    bias, *coefficients = weights
    logit = bias + sum(coef * col(name) for coef, name in zip(coefficients, FEATURES))
    score = 1 / (1 + exp(-logit))
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return features.select("doc_id", score.alias("score"), predicted, "text_hash")
