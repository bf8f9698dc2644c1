"""Tests that WARC archives deduplicate payloads and round-trip every page."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from rowtide.llm import jobs
from rowtide.llm.warc import (
    parse_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import random_text, count_rows, table

# Synthetic test data: a payload and a URL that mimic WARC record framing.
WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.test/1", WARC_LIKE_TEXT),
    (3, "http://a.test/\r\nWARC-Type: revisit é", WARC_LIKE_TEXT),
    (None, "http://a.test/none", WARC_LIKE_TEXT),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.test/long", random_text(50_000, 1)),
    (7, "http://a.test/twice", "again"),
    (7, "http://a.test/twice", "again"),
    (7, "http://a.test/tie", "again"),
]


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("min_bytes, empty_refers_to", [(0, 5), (1, None)])
def test_revisits_resolve_to_original_payloads(
    spark, tmp_path, min_bytes, empty_refers_to
):
    write_archives(pages(spark, PAGES), str(tmp_path), min_bytes)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    original_ids = [3, None, 3, empty_refers_to, None, None, None, None, 7]
    assert count_rows(
        records_df, "page_id", "payload", "refers_to", "record_type"
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            original_id,
            "revisit" if original_id else "response",
        )
        for (page_id, _, html), original_id in zip(PAGES, original_ids)
    )

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.count(WARC_LIKE_TEXT.encode()) == 1
    headers = {
        header["warc-record-id"]: header
        for header, _ in parse_records(io.BytesIO(content))
    }
    for revisit in (
        header for header in headers.values() if header["warc-type"] == "revisit"
    ):
        response = headers[revisit["warc-refers-to"]]
        assert revisit["warc-refers-to-target-uri"] == response["warc-target-uri"]
        assert revisit["warc-payload-digest"] == response["warc-payload-digest"]


# Both archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"junk\r\n"]
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).count() == 0


def test_archive_index_reports_full_payload_size_and_digest_per_page(
    spark, sample_dir, tmp_path
):
    source_df = jobs.read_table(spark, sample_dir, "pages")
    duplicated_df = source_df.union(
        source_df.selectExpr("-1 - page_id", "url", "if(page_id < 9, html, null)")
    )
    duplicated_df.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {
        page.page_id: (page.html or "").encode() for page in duplicated_df.collect()
    }
    max_page_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    assert count_rows(jobs.archive_index(spark, str(tmp_path))) == Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    )
