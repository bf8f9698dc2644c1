"""Predefined corpus jobs, each applying one operator to a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each
as ``<name>.parquet``. Large outputs are summarized by size and checksum.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from rowtide.llm.decontamination import find_leaks
from rowtide.llm.embedding_dedup import group_similar_embeddings
from rowtide.llm.jaccard_join import jaccard_join
from rowtide.llm.packing import pack_sequences, explode_pieces
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.sharding import shuffle_into_shards
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokens import Vocabulary
from rowtide.llm.toxicity import score_toxicity
from rowtide.llm.url_filter import classify_urls
from rowtide.llm.warc import read_archives, resolve_revisits, write_archives
from rowtide.session import truncate_lineage, new_workspace_path

# Site rules for the crawl, as (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_RULE_COLUMNS = ["verdict", "host", "path"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def training_vocabulary() -> Vocabulary:
    """Load the word-level BPE vocabulary from ``$TOKENIZER_DIR``, with end-of-document id 2."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token files, then read them back as an index."""
    output_dir = new_workspace_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, training_vocabulary()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and its edit distance."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark_df).drop("text_hash")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards with equal row counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(docs, shards=16).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings that are linked by a cosine similarity of 0.9 or more."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives, then read them back as an index."""
    output_dir = new_workspace_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir, min_bytes=0)
    payload_size = octet_length("payload").cast("long")
    headers_df = (
        read_archives(spark, output_dir)
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    return resolve_revisits(truncate_lineage(headers_df), "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte substring and report the removals per document."""
    return _summarize_removals(
        remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``repeat_removal`` with the size and count of each document's repeated 50-word passages.

    Fifty words are often shorter than 400 bytes, so this also reports repeats that are not removed.
    """
    docs = read_table(spark, data_dir, "documents")
    return _summarize_removals(
        remove_repeats(docs, length=400, passage_words=50),
        _total_span_bytes("passages").alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def _summarize_removals(removals_df: DataFrame, *extra_cols: Column) -> DataFrame:
    return removals_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        _total_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        *extra_cols,
    )


def _total_span_bytes(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["stop"] - span["start"]
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame | None = None) -> DataFrame:
    """Classify each page by the crawl's site rules, falling back to the blocklist if none match."""
    rules_df = pages.sparkSession.createDataFrame(
        pa.table(list(zip(*SITE_RULES)), _RULE_COLUMNS)
    )
    classified_df = classify_urls(pages, rules_df, blocklist)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per document piece."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(
        pack_sequences(docs, training_vocabulary(), length=4096)
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores_df, _ = score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    )
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
