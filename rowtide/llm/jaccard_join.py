"""An exact Jaccard self-join on word shingles, using set-relation skipping.

1. Collapse documents with identical shingle sets into equivalence classes, and prune classes with
   too many exclusive shingles to reach the threshold with any other class.
2. Group highly similar sets into families of bounded size, delta-encoded against a leader.
3. Build an inverted index over the set prefixes, rarest shingles first. Skipping posting list
   blocks by position leaves the candidate family pairs.
4. Within each family and candidate pair, derive the members' overlaps from their leaders'.

Families are only an optimization: every link is found regardless of how they are formed. A large
cluster of near-duplicates is spread over many families, and therefore over many tasks.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from rowtide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    lengths_to_parent_indices,
    ranges,
    run_offsets,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from rowtide.llm.frames import join_results, select_id_and_text, assign_pair_tiles
from rowtide.llm.links import LINK_SUMMARY_SCHEMA, summarize_links, with_components
from rowtide.llm.set_relations import FAMILY_SCHEMA, Family, iter_candidate_pairs
from rowtide.llm.shingles import shingle_sets
from rowtide.operators.joins import skew_lookup_join
from rowtide.session import truncate_lineage, scratch

_TEXT_AT_ONCE = 1 << 19
_SKETCH_SHINGLES = 8
_FAMILY_TEXT = 2 << 20
_LIST_ENTRIES = 512


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, family_size: int = 256
) -> DataFrame:
    """Link documents whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``n_links`` for every row; columns other than ``doc_id`` and ``text`` are ignored. Shingles
    are compared by 64-bit hash.

    Null or blank text has no shingles and no links. A row with a null id has no links and a null
    component. Duplicate rows link to each other, and empty input returns no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = select_id_and_text(docs).withColumn("tag", F.hash("text"))
    profile_schema = "id long, tag int, size long, digest binary, sketch array<long>"
    profiles_df = truncate_lineage(
        texts_df.mapInArrow(partial(_compute_profiles, words), profile_schema)
    )
    classes_df = truncate_lineage(
        _build_equivalence_classes(
            profiles_df, _count_exclusive_shingles(texts_df, words, share), share
        )
    )
    linkable_df = classes_df.filter("linkable").drop("linkable")
    members_df = join_results(
        texts_df, linkable_df, "inner", id=col("doc_id"), tag=col("tag")
    )
    # Range partitioning keeps each ``kind`` contiguous but still splits a skewed one across tasks.
    members_df = members_df.repartitionByRange("kind", "digest").sortWithinPartitions(
        "kind", "digest"
    )
    raw_families_df = members_df.withColumnRenamed("doc_id", "id").mapInArrow(
        partial(_build_families, words, family_size),
        f"family long, sets struct<{FAMILY_SCHEMA}>",
    )
    with scratch(raw_families_df) as families_df:
        pairs_df = _find_family_pairs(families_df, share)
        summaries_df = truncate_lineage(
            pairs_df.mapInArrow(
                partial(_summarize_family_links, share), LINK_SUMMARY_SCHEMA
            )
        )
    return with_components(profiles_df, classes_df, summaries_df).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the minimum id of each ``jaccard_join`` component.

    All columns are preserved, as are rows with a null id or no words. Rows with the same id and
    text are reduced to one copy.
    """
    linked_by_id = (
        jaccard_join(docs, words, threshold).filter("n_links > 0").groupBy("doc_id")
    )
    is_canonical = bool_or(expr("doc_id = component_id")).alias("stays")
    linked_df = truncate_lineage(
        linked_by_id.agg(is_canonical, count("*").alias("rows"))
    )
    duplicate_ids_df = linked_df.filter("stays AND rows > 1").select("doc_id")
    drop_ids_df = linked_df.filter("NOT stays OR rows > 1").select("doc_id")
    retained_df = join_results(docs, drop_ids_df, "left_anti", doc_id=col("doc_id"))
    if duplicate_ids_df.isEmpty():
        return retained_df
    duplicates_df = join_results(
        docs, duplicate_ids_df, "left_semi", doc_id=col("doc_id")
    )
    return retained_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))


def _compute_profiles(words: int, batches: Batches) -> Batches:
    """Yield each row's shingle count, set digest (null if it cannot link) and bottom-k sketch."""
    for batch in split_batches_by_bytes(batches, "text", _TEXT_AT_ONCE):
        hashes, offsets = shingle_sets(batch["text"], words)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        is_unlinkable = (sizes == 0) | np.asarray(batch["doc_id"].is_null())
        sketch_sizes = np.minimum(sizes, _SKETCH_SHINGLES)
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "tag": batch["tag"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary(), mask=is_unlinkable),
                "sketch": to_list_array(
                    hashes[ranges(offsets[:-1], sketch_sizes)],
                    lengths_to_offsets(sketch_sizes),
                ),
            }
        )


def _count_exclusive_shingles(
    texts_df: DataFrame, words: int, share: Fraction
) -> DataFrame:
    """Count the shingles exclusive to each row (``own``) and flag those in its sketch (``own_bits``).

    In a set that reaches the threshold, at most ``1 - share`` of the shingles are exclusive. They
    are counted over the whole corpus, sampling a hash range twice as wide as that fraction. The
    count is a lower bound, so a document that has a link is never pruned.
    """
    max_hash = int(min(2 * (1 - share), 1) * (2**64 - 1)) - 2**63

    def sample_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_AT_ONCE):
            hashes, offsets = shingle_sets(batch["text"], words)
            sampled = np.flatnonzero(hashes <= max_hash)
            row_indices = lengths_to_parent_indices(np.diff(offsets))[sampled]
            bits = (
                1 << np.minimum(sampled - offsets[row_indices], _SKETCH_SHINGLES)
            ).astype(np.int8)
            doc_keys = {
                name: batch[name].take(row_indices) for name in ("doc_id", "tag")
            }
            yield pa.record_batch({"token": hashes[sampled], **doc_keys, "bit": bits})

    entries_df = texts_df.mapInArrow(
        sample_shingles, "token long, doc_id long, tag int, bit byte"
    )
    doc_aggs = (F.min(name).alias(name) for name in entries_df.columns[1:])
    exclusive_df = (
        entries_df.groupBy("token")
        .agg(*doc_aggs, count("*").alias("rows"))
        .filter("rows = 1")
    )
    by_doc = exclusive_df.groupBy(col("doc_id").alias("id"), "tag")
    return by_doc.agg(count("*").alias("own"), bit_or("bit").alias("own_bits"))


def _build_equivalence_classes(
    profiles_df: DataFrame, exclusive_counts_df: DataFrame, share: Fraction
) -> DataFrame:
    """Return one row per distinct set, with its first document, ``linkable`` flag and ``kind``.

    ``kind`` is a clustering key built from the set's two smallest hashes. Exclusive shingles are
    ignored because they are likely to come from edits.
    """
    joined_df = profiles_df.filter("digest IS NOT NULL").join(
        exclusive_counts_df, ["id", "tag"], "left"
    )
    max_overlap = col("size") - zeroifnull("own")
    linkable = max_overlap * share.denominator >= col("size") * share.numerator
    shared_hashes = F.filter(
        "sketch", lambda _, index: getbit(zeroifnull("own_bits"), index) == 0
    )
    cluster_key = xxhash64(F.slice(shared_hashes, 1, 2))
    first_doc = F.min(
        struct(
            "id", "tag", "size", linkable.alias("linkable"), cluster_key.alias("kind")
        )
    )
    classes_df = joined_df.groupBy("digest").agg(
        first_doc.alias("first"), count("*").alias("copies")
    )
    return classes_df.select("digest", "copies", "first.*")


def _build_families(words: int, family_size: int, batches: Batches) -> Batches:
    """Split texts sorted by ``kind`` and ``digest`` into families, yielding one row per family."""
    last_digest = None
    for batch in split_batches_by_bytes(batches, "text", _FAMILY_TEXT):
        digests = [last_digest, *batch["digest"].to_pylist()]
        deduped = batch.filter([a != b for a, b in pairwise(digests)])
        last_digest = digests[-1]
        if not len(deduped):
            continue
        cluster_spans = pairwise(run_offsets(deduped["kind"].to_numpy()).tolist())
        starts = [
            i for start, stop in cluster_spans for i in range(start, stop, family_size)
        ]
        members = deduped.select(["digest", "id", "copies", "size"])
        hashes, offsets = shingle_sets(deduped["text"], words)
        spans = pairwise([*starts, len(deduped)])
        fields = [
            Family.of(members[a:b], hashes, offsets[a : b + 1]).fields()
            for a, b in spans
        ]
        columns = [
            to_list_array(
                pa.concat_arrays(values),
                lengths_to_offsets([len(value) for value in values]),
            )
            for values in zip(*fields)
        ]
        family_structs = pa.StructArray.from_arrays(
            columns, list(Family.__annotations__)
        )
        family_ids = flatten_bytes(deduped["digest"].take(starts))[0].view(np.int64)[
            ::2
        ]
        yield pa.record_batch({"family": family_ids, "sets": family_structs})


def _find_family_pairs(families_df: DataFrame, share: Fraction) -> DataFrame:
    """Return the candidate family pairs, plus each family on its own with a null ``other``."""
    tokens_df = families_df.select("family", explode("sets.tokens").alias("token"))
    counts_df = tokens_df.groupBy("token").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    shared_by_family = skew_lookup_join(tokens_df, counts_df, "token").groupBy("family")
    ordered_df = families_df.join(
        shared_by_family.agg(rarest_first.alias("shared")), "family"
    )
    entry_schema = "token long, size long, position long, family long"
    entries_df = truncate_lineage(
        ordered_df.mapInArrow(partial(_build_index_entries, share), entry_schema)
    )
    postings_df = assign_pair_tiles(entries_df, "token", col("family"), _LIST_ENTRIES)
    pairs_df = postings_df.mapInArrow(
        partial(_generate_candidates, share), "family long, partner long"
    ).distinct()
    partners_df = families_df.select(
        col("family").alias("partner"), col("sets").alias("other")
    )
    cross_family_df = skew_lookup_join(
        skew_lookup_join(pairs_df, families_df, "family"), partners_df, "partner"
    ).select("sets", "other")
    return families_df.select("sets").unionByName(
        cross_family_df, allowMissingColumns=True
    )


def _build_index_entries(share: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        prefixes = [
            Family.read(sets).prefixes(shared.values.to_numpy(), share)
            for sets, shared in zip(batch["sets"], batch["shared"])
        ]
        entries = dict(zip(("token", "size", "position"), np.concatenate(prefixes).T))
        family_ids = batch["family"].take(
            lengths_to_parent_indices([len(prefix) for prefix in prefixes])
        )
        yield pa.record_batch(entries | {"family": family_ids})


def _generate_candidates(share: Fraction, batches: Batches) -> Batches:
    for batch, offsets in align_batches_to_groups(batches, "token", "low", "high"):
        list_ids = lengths_to_parent_indices(np.diff(offsets))
        batch = batch.take(np.lexsort((batch["position"], batch["size"], list_ids)))
        size, position, family = (
            batch[name].to_numpy() for name in ("size", "position", "family")
        )
        family_ids, family_indices = np.unique(family, return_inverse=True)
        for probe, candidate in iter_candidate_pairs(list_ids, size, position, share):
            low, high = np.sort(
                [family_indices[probe], family_indices[candidate]], axis=0
            )
            low, high = np.divmod(
                np.unique((low * len(family_ids) + high)[low != high]), len(family_ids)
            )
            yield pa.record_batch(
                {"family": family_ids[low], "partner": family_ids[high]}
            )


def _summarize_family_links(share: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        summaries = []
        for sets, other in zip(batch["sets"], batch["other"]):
            if not other.is_valid and len(sets["members"]) == 1:
                continue
            left = Family.read(sets)
            right = Family.read(other) if other.is_valid else left
            overlaps = left.overlaps(right)
            union_sizes = left.sizes[:, None] + right.sizes - overlaps
            adjacency = overlaps * share.denominator >= union_sizes * share.numerator
            adjacency = adjacency if other.is_valid else np.triu(adjacency, 1)
            if adjacency.any():
                summaries.append(
                    summarize_links(left.members, right.members, adjacency)
                )
        if summaries:
            yield pa.concat_batches(summaries)
