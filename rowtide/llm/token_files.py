"""Binary token ID files, compressed with one Re-Pair grammar per shard.

Each file stores the token IDs for a range of documents, split into fixed-length shards. All
integers are little-endian::

    shards     concatenated serialized grammars
    index      64-bit integers: shard byte offsets, document token offsets, document IDs, and a
               null mask (1 where the document ID is null)
    trailer    tokens per shard, shard count, document count, the eight ``MAGIC`` bytes
"""

import struct
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from rowtide.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    slice_by_weight,
    split_batches_by_bytes,
)
from rowtide.llm.files import read_files, write_files
from rowtide.llm.frames import select_id_and_text, estimate_text_partitions
from rowtide.llm.grammar import MAX_IDS, Grammar
from rowtide.llm.tokens import TEXT_BATCH_BYTES, Encoder, Vocabulary

MAGIC = b"REPAIR01"

_TRAILER_FORMAT = "<QQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_ids: int = MAX_IDS
) -> None:
    """Tokenize each text, append the end token, and write to a new folder in ``doc_id`` order.

    Null or empty text produces only the end token, and long texts can span multiple shards. Null
    document IDs sort first. Rows with duplicate IDs are all written, ordered by text hash. Other
    columns are ignored, and empty input produces a manifest with no files.
    """
    if not 0 < shard_ids <= MAX_IDS:
        raise ValueError(f"A shard holds from 1 to {MAX_IDS} ids.")
    texts_df = select_id_and_text(docs)
    sort_keys = "doc_id", xxhash64("text")
    sorted_df = texts_df.repartitionByRange(
        estimate_text_partitions(texts_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_files(sorted_df, folder, ".repair", partial(_write, vocabulary, shard_ids))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    return read_files(
        spark, folder, _read, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access token file reader. Read document ``n`` with ``ids(*bounds[n : n + 2])``."""

    def __init__(self, stream: pa.NativeFile):
        trailer_offset = stream.size() - _TRAILER_BYTES
        trailer = stream.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("This is not a whole token file.")
        self._stream = stream
        self._shard_ids, num_shards, num_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        section_sizes = [num_shards + 1, num_docs + 1, num_docs, num_docs]
        index = np.frombuffer(
            stream.read_at(
                8 * sum(section_sizes), trailer_offset - 8 * sum(section_sizes)
            ),
            "<i8",
        )
        self._shard_bounds, self.bounds, doc_ids, null_mask = np.split(
            index, np.cumsum(section_sizes[:-1])
        )
        self.doc_ids = pa.array(doc_ids, mask=null_mask == 1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the shards that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The file has {self.bounds[-1]} ids.")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            shard, offset = divmod(start, self._shard_ids)
            byte_start, byte_stop = self._shard_bounds[shard : shard + 2].tolist()
            grammar = Grammar.from_bytes(
                self._stream.read_at(byte_stop - byte_start, byte_start)
            )
            chunks.append(
                grammar.expand(offset, min(offset + stop - start, self._shard_ids))
            )
            start += len(chunks[-1])
        return np.concatenate(chunks)


def _write(
    vocabulary: Vocabulary, shard_ids: int, batches: Batches, stream: pa.NativeFile
) -> int:
    encoder = Encoder(vocabulary)
    buffer, shard_bytes, doc_ids, token_counts = (
        np.empty(0, encoder.id_type),
        [],
        [],
        [],
    )
    for batch in split_batches_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        token_ids, bounds = encoder.encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        token_counts.append(np.diff(bounds))
        buffer = np.append(buffer, token_ids)
        while len(buffer) >= shard_ids:
            shard_bytes.append(stream.write(Grammar.of(buffer[:shard_ids]).to_bytes()))
            buffer = buffer[shard_ids:]
    if len(buffer):
        shard_bytes.append(stream.write(Grammar.of(buffer).to_bytes()))
    bounds = lengths_to_offsets(np.concatenate(token_counts))
    filled_doc_ids = [doc_id or 0 for doc_id in doc_ids]
    null_mask = [doc_id is None for doc_id in doc_ids]
    stream.write(
        np.concatenate(
            [lengths_to_offsets(shard_bytes), bounds, filled_doc_ids, null_mask],
            dtype="<i8",
        )
    )
    stream.write(
        struct.pack(_TRAILER_FORMAT, shard_ids, len(shard_bytes), len(doc_ids), MAGIC)
    )
    return int(bounds[-1])


def _read(stream: pa.NativeFile, entry: dict) -> Batches:
    token_file = TokenFile(stream)
    for doc_slice in slice_by_weight(np.diff(token_file.bounds), 4 * MAX_IDS):
        bounds = token_file.bounds[doc_slice.start : doc_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids[doc_slice],
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
