"""Read and write web archives (WARC 1.1) with payload deduplication.

Only headers are shuffled, keyed by payload digest, to select the response record that stores each
payload. Other pages with the same payload are written as revisit records that reference it. Each
record is a separate gzip member, as archive tools expect.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm.arrays import Batches, split_batches_by_bytes
from rowtide.llm.files import read_files, write_files
from rowtide.llm.frames import join_results
from rowtide.operators.joins import skew_lookup_join

# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI without percent-encoding.
_URI_MARKS = "!#$%&'()*+,-./:;=?@[]_~"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    directory: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Payloads of at least ``min_bytes`` are deduplicated: the page with the highest id is written as
    the response and the rest as revisits. Smaller payloads are always written as responses.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Null ids rank lowest, ties are broken by URL, and duplicates of
    the response row are written as identical responses. Other columns are ignored, and empty input
    produces no files.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    # Deduplicate on SHA-256: the SHA-1 digest used by WARC is vulnerable to collision attacks.
    digest = unhex(sha2("payload", 256))
    by_digest = records.where(octet_length("payload") >= min_bytes).groupBy(
        digest.alias("digest")
    )
    original = F.max(struct("page_id", "url")).alias("original")
    duplicates = (
        by_digest.agg(original, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_files(
        join_results(records, duplicates, digest=digest),
        directory,
        ".warc.gz",
        partial(_write, date),
    )


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the response and revisit records from a directory written by ``write_archives``.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``,
    ``payload_digest`` (base32 SHA-1) and ``payload``, which is null for revisits. A corrupt record
    fails the read.
    """
    return read_files(
        spark, directory, _read, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns`` (default: ``payload``) from the response it references.

    Adds ``refers_to``, the ``page_id`` of that response. Unmatched revisits get nulls.
    """
    columns = columns or ("payload",)
    responses = records.where("record_type = 'response'")
    original = first(struct("page_id", *columns)).alias("original")
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        original
    )
    revisits = records.where("record_type = 'revisit'")
    revisits = skew_lookup_join(revisits, originals, "refers_to_record", "left")
    resolved_columns = {name: col("original")[name] for name in columns}
    revisits = revisits.withColumns(
        resolved_columns | {"refers_to": col("original.page_id")}
    )
    return responses.unionByName(revisits.drop("original"), allowMissingColumns=True)


def _write(date: str, batches: Batches, stream: pa.NativeFile) -> int:
    info_header = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    info_block = b"software: rowtide\r\nformat: WARC File Format 1.1\r\n"
    stream.write(
        _build_gzip_member(
            info_header | {"Content-Type": "application/warc-fields"}, info_block
        )
    )
    record_count = 0
    for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES):
        stream.writelines(
            _build_page_record(date, **page) for page in batch.to_pylist()
        )
        record_count += len(batch)
    return record_count


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = _sha1(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b" % (len(payload), _BLANK_LINE)
    header = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        header["Page-ID"] = str(page_id)
    if original in (None, {"page_id": page_id, "url": url}):
        return _build_gzip_member(header, block + payload)
    revisit_header = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(header | revisit_header, block)


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    """Return a deterministic id that is stable across retries and computable from any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, digest, page_id, url))).urn}>"


def _to_target_uri(url: str | None) -> str:
    return quote(url, _URI_MARKS) if url else "about:blank"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_gzip_member(header: dict[str, str], block: bytes) -> bytes:
    fields = header | {
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level=1, wbits=16 + zlib.MAX_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(header, block)`` per record of a decompressed archive, lowercasing field names."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {version[:40]!r}.")
        header = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        block = stream.read(int(header.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"The record {header.get('warc-record-id')} is cut short.")
        yield header, block


def _read(stream: pa.NativeFile, entry: dict) -> Batches:
    rows, batch_bytes, record_count = [], 0, 0
    for header, block in parse_records(gzip.GzipFile(fileobj=stream, mode="rb")):
        if header["warc-type"] in ("response", "revisit"):
            rows.append(_record_to_row(header, block))
            batch_bytes = batch_bytes + len(block)
            record_count = record_count + 1
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if record_count != entry["items"]:
        raise ValueError(
            f"{entry['name']} has {record_count} of its {entry['items']} records."
        )
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(header: dict[str, str], block: bytes) -> dict:
    digest = header["warc-payload-digest"].removeprefix("sha1:")
    payload = (
        block.partition(_BLANK_LINE)[2] if header["warc-type"] == "response" else None
    )
    if payload is not None and _sha1(payload) != digest:
        raise ValueError(
            f"The payload of {header['warc-record-id']} does not match its digest."
        )
    return {
        "page_id": int(header["page-id"]) if "page-id" in header else None,
        "url": header["warc-target-uri"],
        "record_type": header["warc-type"],
        "record_id": header["warc-record-id"],
        "refers_to_record": header.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
