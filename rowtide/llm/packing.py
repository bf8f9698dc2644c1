"""Pack documents into training sequences by concatenating them and splitting at a fixed length.

The first pass tokenizes the texts and counts the tokens per partition. Prefix sums of those counts
give each partition's offset in the global token stream, so the second pass can split it locally.
Only the few sequences that span a partition or chunk boundary are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from rowtide.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_groups,
    flatten_bytes,
    to_list_array,
    split_batches_by_bytes,
)
from rowtide.llm.frames import (
    select_id_and_text,
    partition_totals,
    checkpoint_rows,
    estimate_text_partitions,
)
from rowtide.llm.tokens import TEXT_BATCH_BYTES, Encoder, Vocabulary

_ID_BYTES = 4
_IDS_AT_ONCE = 1 << 21
_SEQUENCE = (
    "sequence_id long, n_tokens long, ids binary, boundaries array<"
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Pack all documents, each followed by the end token, into sequences of ``length`` tokens.

    Returns ``sequence_id`` (consecutive from 0), ``n_tokens``, ``ids`` (little-endian uint32; only
    the last sequence is padded) and ``boundaries``. Each boundary record describes one document
    piece: its ``doc_id``, its ``start`` and ``length`` in that document, the document's token count
    (``doc_tokens``) and the piece's ``offset`` in the sequence.

    Input order is preserved, and every row is packed regardless of its id, including duplicates.
    Null or empty text produces only the end token, and a long text spans multiple sequences.
    Other columns are ignored, and empty input produces no sequences.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one id.")
    texts_df = select_id_and_text(docs)
    texts_df = texts_df.coalesce(estimate_text_partitions(texts_df))
    schema = "doc_id long, n_tokens long, ids binary"
    encoded_df = checkpoint_rows(
        texts_df.mapInArrow(partial(_encode, vocabulary), schema)
    )
    partition_offsets = lengths_to_offsets(
        partition_totals(encoded_df, col("n_tokens"))
    )
    split_fn = partial(
        _split_into_sequences,
        docs.sparkSession.sparkContext.broadcast(partition_offsets),
        length,
    )
    tagged_df = encoded_df.withColumn("part", spark_partition_id())
    full_df, partial_df = (
        tagged_df.mapInArrow(partial(split_fn, full), _SEQUENCE)
        for full in (True, False)
    )
    return full_df.union(_merge_partial_sequences(partial_df, length, pad_id))


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per boundary record, with its ``sequence_id`` and its slice of ``ids``."""
    pieces_df = sequences_df.select("sequence_id", "ids", inline("boundaries"))
    token_ids = substring(
        "ids", _ID_BYTES * col("offset") + 1, _ID_BYTES * col("length")
    )
    return pieces_df.withColumn("ids", token_ids)


def _encode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encoder = Encoder(vocabulary)
    for batch in split_batches_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
        yield pa.record_batch(columns | {"ids": to_binary_array(ids, offsets)})


def _assign_stream_offsets(origins: np.ndarray, batches: Batches) -> Batches:
    """Add the global token offset (``origin``) and chunk index (``stretch``) of each document."""
    tokens_seen = 0
    for batch in batches:
        offsets = tokens_seen + lengths_to_offsets(batch["n_tokens"].to_numpy())
        starts = origins[batch["part"][0].as_py()] + offsets[:-1]
        tokens_seen = offsets[-1]
        batch = batch.append_column("origin", pa.array(starts))
        yield batch.append_column("stretch", pa.array(starts // _IDS_AT_ONCE))


def _split_into_sequences(
    origins: Broadcast, length: int, full: bool, batches: Batches
) -> Batches:
    """Split chunks at multiples of ``length``; ``full`` selects complete or partial sequences."""
    for batch in iter_groups(_assign_stream_offsets(origins.value, batches), "stretch"):
        chunk_start = batch["origin"][0].as_py()
        doc_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        id_bytes = flatten_bytes(batch["ids"])[0]
        num_tokens = doc_offsets[-1]
        ids = id_bytes.view(f"<u{len(id_bytes) // num_tokens}").astype("<u4")
        seq_offsets = np.union1d(
            [0, num_tokens], np.arange(-chunk_start % length, num_tokens, length)
        )
        piece_offsets = np.union1d(seq_offsets, doc_offsets)
        doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
        boundaries = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": batch["n_tokens"].take(doc_indices),
                "offset": (chunk_start + piece_offsets[:-1]) % length,
            }
        ).to_struct_array()
        sequences = pa.record_batch(
            {
                "sequence_id": (chunk_start + seq_offsets[:-1]) // length,
                "n_tokens": np.diff(seq_offsets),
                "ids": to_binary_array(ids, seq_offsets),
                "boundaries": to_list_array(
                    boundaries, np.searchsorted(piece_offsets, seq_offsets)
                ),
            }
        )
        yield sequences.filter((np.diff(seq_offsets) == length) == full)


def _merge_partial_sequences(
    partial_df: DataFrame, length: int, pad_id: int
) -> DataFrame:
    """Merge partial sequences by ``sequence_id``, padding the final sequence if it is short."""
    part = struct(col("boundaries")[0]["offset"].alias("offset"), "ids", "boundaries")
    parts = sort_array(collect_list(part)).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part_ids: concat(acc, part_ids))
    padded_ids = rpad(
        ids, _ID_BYTES * length, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences_df = partial_df.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"), parts
    )
    return sequences_df.select(
        "sequence_id", "n_tokens", padded_ids, flatten("parts.boundaries")
    )
