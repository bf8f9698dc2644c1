"""Classify URLs against host/path rules and a blocklist, prefiltered by a blocked Bloom filter.

Rules and blocklisted URLs are stored as canonical keys in one filter (Putze et al., "Cache-, Hash-
and Space-Efficient Bloom Filters", 2007). Each URL is exploded into its candidate keys. The filter
drops nearly all of them before the shuffle, and an exact hash join removes the false positives.
"""

import math
import operator
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    isnull,
    left,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from rowtide.llm.frames import join_results
from rowtide.session import truncate_lineage

# Caps the filter at 32 MiB. More keys raise the false-positive rate but do not affect correctness.
MAX_BLOCKS = 1 << 19

_BLOOM_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|\z)"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter with ``size`` blocks of eight 64-bit words.

    Each key sets one bit in every word of a single block.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame, bits_per_key: float = 16) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column, combining bits map-side before the shuffle."""
        num_blocks = min(
            max(math.ceil(entries.count() * bits_per_key / 512), 1), MAX_BLOCKS
        )
        words = (
            bit_or(mask).alias(word)
            for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks())
        )
        return cls(
            entries.groupBy(_bloom_block_index(num_blocks)).agg(*words), num_blocks
        )

    def possible(self, probes: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        joined = probes.select("*", _bloom_block_index(self.size)).join(
            broadcast(self.blocks), "block"
        )
        conditions = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks())
        )
        return joined.filter(reduce(operator.and_, conditions)).select(probes.columns)


def _bloom_block_index(num_blocks: int) -> Column:
    return pmod(F.hash("key"), lit(num_blocks)).alias("block")


def _bloom_bit_masks() -> list[Column]:
    bit_indices = (
        f"int(shiftright(xxhash64(key), {6 * i}) & 63)"
        for i in range(len(_BLOOM_WORD_COLUMNS))
    )
    return [expr(f"shiftleft(1L, {bit_index})") for bit_index in bit_indices]


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(host, regexp_replace(extract_path(url), r"/\z", ""))
    return when(host != "", concat_ws("?", base_url, query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns for each page's ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest matching rule takes precedence, and block rules win ties. If no rule
    matches, a page is blocked when its canonical URL equals that of a ``url`` in the blocklist.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Rules without
    a path match every path, and rules without a host or verdict are ignored. Duplicate pages are
    preserved, while rules and blocklist entries are deduplicated. Existing columns with the same
    names as the new ones are overwritten.
    """
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    entries = truncate_lineage(_entries(rules, blocklist))
    url = col("url")
    keys = explode(array_append(_rule_keys(rules), canonical_url(url))).alias("key")
    host_labels = split(extract_host(url), r"\.").alias("labels")
    url_parts = pages.select(url, host_labels, extract_path(url).alias("path"))
    candidates = BlockedBloomFilter.of(entries, bits_per_key).possible(
        url_parts.select(url, keys)
    )
    matches_by_url = candidates.join(entries.hint("shuffle_hash"), "key").groupBy("url")
    rule_priority = struct(F.length("rule"), "verdict", "rule")
    best_rule = F.max(when(col("rule").isNotNull(), rule_priority)).alias("best")
    matches = matches_by_url.agg(best_rule, bool_or(isnull("rule")).alias("listed"))
    classified = join_results(
        pages, matches.select("url", "best.rule", "best.verdict", "listed"), url=url
    )
    is_listed = coalesce("listed", lit(False))
    verdict = coalesce("verdict", when(is_listed, "block").otherwise("allow"))
    return classified.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "listed": is_listed,
            "verdict": verdict,
        }
    )


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the (``key``, ``rule``, ``verdict``) lookup table. Only rule keys contain ``#``."""
    key, rule_name = concat_ws("#", "host", "path"), concat("host", "path")
    entries = rules.select(key.alias("key"), rule_name.alias("rule"), "verdict")
    if blocklist is not None:
        blocklist_keys = blocklist.select(
            canonical_url(col("url")).alias("key")
        ).dropna()
        entries = entries.unionByName(blocklist_keys, allowMissingColumns=True)
    return entries.distinct()


def _rule_keys(rules: DataFrame) -> Column:
    """Build an array of candidate rule keys from the host ``labels`` and ``path`` columns.

    Only label counts and path lengths that occur in ``rules`` are generated.
    """
    aggregates = collect_set(F.size(split("host", r"\."))), collect_set(
        F.length("path")
    )
    depths, lengths = (
        lit(values).cast("array<int>") for values in rules.agg(*aggregates).first()
    )

    def build_keys(depth: Column) -> Column:
        domain = array_join(F.slice("labels", -depth, depth), ".")
        prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
        return transform(
            prefix_lengths, lambda length: concat_ws("#", domain, left("path", length))
        )

    return flatten(
        transform(F.filter(depths, lambda depth: depth <= F.size("labels")), build_keys)
    )
