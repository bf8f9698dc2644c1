"""Read JSON landing files in chunks, so that no file has to fit in one value or one task.

JSON Lines files are split into byte ranges that tasks read in parallel. A JSON array is not
splittable, so a single task reads it element by element.
"""

import hashlib
import io
import json
import re
import sys
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, TextIO

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

PIECE_BYTES = 4 << 20
RANGE_BYTES = 32 << 20

_PIECE = {
    "layout": "string",
    "start": "bigint",
    "skipped": "bigint",
    "content": "string",
    "unparsed": "boolean",
    "digest": "string",
}
_BLANKS = re.compile(r"[ \t\r\n]*")
# A parse error this close to the end of the buffer may just be a truncated token or escape.
_LONGEST_TOKEN = 16

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_in_chunks(
    files: DataFrame, root_uri: str, numbered: bool = False
) -> DataFrame:
    """Read files in chunks, given their ``size`` and a ``stored_path`` relative to ``root_uri``.

    Each chunk has its file's columns and ``layout``, a ``start`` unique within the file, and
    ``content`` holding complete lines or an array of complete elements. A malformed array yields
    ``unparsed`` chunks, which reproduce its full text when ordered by ``start``. With ``numbered``,
    each file is read by a single task, and ``skipped`` counts the lines or elements preceding each
    chunk.

    ``digest`` is either empty or a range's start offset and the SHA-256 of the bytes read for it.
    Together, the digests of a file's chunks cover all its bytes.
    """
    range_bytes = 2**62 if numbered else RANGE_BYTES
    start_offsets = sequence(lit(0).cast("bigint"), col("size") - 1, lit(range_bytes))
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    ranges_df = files.withColumn("start", explode(start_offsets)).repartition(
        parallelism, "stored_path", "start"
    )
    schema = ", ".join(
        [files.schema.toNullable().toDDL(), *map(" ".join, _PIECE.items())]
    )
    return ranges_df.mapInArrow(
        partial(_read, root_uri, range_bytes, PIECE_BYTES), schema
    )


def _read(
    root_uri: str, range_bytes: int, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        start = row["start"][0].as_py()
        file_metadata = row.drop_columns("start")
        path = f"{base_path}/{row['stored_path'][0]}"
        with io.BufferedReader(file_system.open_input_file(path)) as stream:
            if (layout := _detect_layout(stream)) == "array":
                chunks = [] if start else _iter_array_chunks(stream, piece_bytes)
            else:
                chunks = _iter_line_chunks(
                    stream, start, start + range_bytes, piece_bytes
                )
            for chunk in chunks:
                chunk_columns = [pa.array([value]) for value in (layout, *chunk)]
                yield pa.record_batch(
                    file_metadata.columns + chunk_columns,
                    [*file_metadata.column_names, *_PIECE],
                )


def _detect_layout(stream: BinaryIO) -> str:
    while block := stream.read(io.DEFAULT_BUFFER_SIZE):
        if first_byte := block.lstrip()[:1]:
            return "array" if first_byte == b"[" else "lines"
    return "empty"


def _iter_line_chunks(
    stream: io.BufferedReader, start: int, stop: int, size: int
) -> Iterator[tuple]:
    """Yield chunks of the lines that begin in the byte range ``[start, stop)``."""
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline()
    line_offset, hasher = 0, hashlib.sha256()
    while (byte_offset := stream.tell()) < stop and (
        block := stream.read(min(size, stop - byte_offset))
    ):
        block += b"" if block.endswith(b"\n") else stream.readline()
        hasher.update(block)
        has_more = stream.tell() < stop and stream.peek(1)
        digest = "" if has_more else f"{start} {hasher.hexdigest()}"
        yield byte_offset, line_offset, block.decode(errors="replace"), False, digest
        line_offset += block.count(b"\n")


def _iter_array_chunks(stream: BinaryIO, size: int) -> Iterator[tuple]:
    """Yield chunks of a JSON array, parsing it twice so a malformed one is never partly loaded."""
    stream.seek(0)
    digest = f"0 {hashlib.file_digest(stream, 'sha256').hexdigest()}"
    text = io.TextIOWrapper(stream, "utf-8", "replace", newline="")
    try:
        for _ in _JsonArrayReader(text, size):
            pass
    except (ValueError, RecursionError):
        text.seek(0)
        for index, chunk in enumerate(iter(partial(text.read, size), "")):
            yield index * size, 0, chunk, True, digest
        return
    element_offset, buffer, buffered_chars = 0, [], 0
    for element in _JsonArrayReader(text, size):
        if buffered_chars >= size:
            yield element_offset, element_offset, f"[{','.join(buffer)}]", False, digest
            element_offset = element_offset + len(buffer)
            buffer = []
            buffered_chars = 0
        buffer.append(element)
        buffered_chars += len(element)
    yield element_offset, element_offset, f"[{','.join(buffer)}]", False, digest


def _reject_non_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


class _JsonArrayReader:
    """Iterate over the raw text of a JSON array's elements, raising ``ValueError`` if malformed."""

    def __init__(self, text: TextIO, read_size: int):
        text.seek(0)
        self._text, self._read_size = text, read_size
        self._decoder = json.JSONDecoder(parse_constant=_reject_non_json_constant)
        self._buffer, self._at = "", 0

    def __iter__(self) -> Iterator[str]:
        self._expect("[")
        if not self._skip("]"):
            yield self._element()
            while self._skip(","):
                yield self._element()
            self._expect("]")
        self._expect("")

    def _read_on(self) -> bool:
        remaining = self._buffer[self._at :]
        self._buffer, self._at = (
            remaining + self._text.read(max(self._read_size, len(remaining))),
            0,
        )
        return len(self._buffer) > len(remaining)

    def _peek(self) -> str:
        """Skip whitespace and return the next character, or an empty string at EOF."""
        while True:
            self._at = _BLANKS.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._read_on():
                return self._buffer[self._at : self._at + 1]

    def _skip(self, token: str) -> bool:
        matched = self._peek() == token
        self._at += matched
        return matched

    def _expect(self, token: str) -> None:
        if not self._skip(token):
            raise ValueError(
                f"Expected {token or 'the end'}, but found {self._peek()!r}."
            )

    def _element(self) -> str:
        self._peek()
        while True:
            try:
                length = self._decoder.raw_decode(self._buffer, self._at)[1] - self._at
            except json.JSONDecodeError as error:
                near_end = error.pos + _LONGEST_TOKEN > len(self._buffer)
                if not (
                    (near_end or error.msg.startswith("Unterminated"))
                    and self._read_on()
                ):
                    raise
                continue
            # A number near the end of the buffer may continue in the next read.
            if (
                self._at + length + _LONGEST_TOKEN < len(self._buffer)
                or not self._read_on()
            ):
                self._at += length
                return self._buffer[self._at - length : self._at]
