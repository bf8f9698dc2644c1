"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.

Null and empty texts pass through all filters unchanged and are packed as a single end token. Long
texts are not truncated, rows without an id are never treated as near-duplicates, and empty input
produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.jaccard_join import drop_near_duplicates
from rowtide.llm.jobs import is_held_out, read_table, training_vocabulary
from rowtide.llm.packing import pack_sequences
from rowtide.llm.repeats import drop_repeats
from rowtide.llm.toxicity import drop_toxic
from rowtide.session import truncate_lineage

# Minimum passage length in words, and the matching lower bound in bytes (single-letter words).
PASSAGE_WORDS = 50
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression-based classifier flags as toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out()))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars`` if the column is present."""
    deduplicated_df = drop_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 4,096 token ids with document boundary records."""
    return pack_sequences(docs, training_vocabulary(), length=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeats),
    ("decontamination", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = truncate_lineage(stage(spark, docs, sf_dir))
    return docs
