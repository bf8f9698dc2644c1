"""Small synthetic corpora and naive reference implementations for testing the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "tag",
    "size",
    "digest",
    "start",
    "spans",
    "kept",
    "row",
    "shard",
    "slot",
    "key",
    "host",
    "rule",
    "verdict",
    "score",
    "original",
    "rest",
    "count",
    "_doc",
    "odd.name",
)


def random_text(num_words: int, seed: int) -> str:
    """Generate a text of random words that are almost all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame of ``doc_id`` and ``text`` using ``table``."""
    return table(spark, rows, "doc_id long, text string")


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, short, non-ASCII, repeated and long texts, and duplicate or null IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Äé 😀 漢字\u00a0x",
        "x" * 3000,
        random_text(30_000, 77),
    ]
    duplicate_row = (first_id + 20, random_text(90, 78))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, random_text(80, 79)),
        (None, None),
    ]


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component, comparing all pairs."""
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if ids[a] is not None and ids[b] is not None and is_linked(a, b)
    ]
    degrees = Counter(row for edge in edges for row in edge)
    component_ids = list(ids)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [(degrees[row], component_ids[row]) for row in range(len(ids))]


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the set of word shingles in ``text``."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}
