"""Test that a stored replica matches a full log replay, regardless of batching and layout."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.types import StructType

from rowtide.storage import catalog
from rowtide.storage.buckets import SINGLE_BUCKET, hash_bucket_expr, range_bucket_expr
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.replica import Replica
from rowtide.storage.versions import Batch
from tests.support import (
    CHANGE_ORDER,
    CHANGE_SCHEMA,
    make_df,
    random_changes,
    replay_changes,
    rows,
)

LAYOUTS = pytest.mark.parametrize(
    "bucket_by",
    [range_bucket_expr("key", 2, 5), hash_bucket_expr("key", 3)],
    ids=["ranges", "hashes"],
)


def _make_replica(spark, path, bucket_by: str = SINGLE_BUCKET, **options) -> Replica:
    options["partition_by"] = "place"
    return Replica(spark, str(path), CHANGE_SCHEMA, CHANGE_ORDER, bucket_by, **options)


def _merge(replica: Replica, changes: list[tuple], batch: Batch | None = None):
    return replica.merge(make_df(replica.table.spark, changes, CHANGE_SCHEMA), batch)


@LAYOUTS
def test_out_of_order_batches_match_log_replay_and_produce_correct_change_feed(
    spark, tmp_path, bucket_by
):
    rng, log = Random(1), []
    for size in (200, 6, 3, 60):
        replica = _make_replica(spark, tmp_path, bucket_by)
        previous_version = replica.table.current().number
        previous_rows = replay_changes(log)
        changes = random_changes(rng, size) + log[:2]
        version = _merge(replica, changes)
        log += changes
        assert rows(replica.read()) == replay_changes(log)

        row_counts = Counter(previous_rows)
        for *row, sign in replica.changes_between(previous_version, version).collect():
            row_counts[tuple(row)] += sign
        assert row_counts == Counter(replay_changes(log))


@LAYOUTS
def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(
    spark, tmp_path, bucket_by
):
    replica = _make_replica(spark, tmp_path, bucket_by)
    _merge(replica, [(1, 5, "u", "north"), (2, 5, "d", None), (3, 5, "d", None)])
    _merge(replica, [(1, 4, "u", "south"), (2, 4, "u", "south"), (3, 6, "u", "south")])
    assert rows(replica.read()) == [(1, 5, "u", "north"), (3, 6, "u", "south")]
    assert rows(replica.tombstones(), "key") == [(2,)]


def test_merge_is_idempotent(spark, tmp_path):
    replica = _make_replica(spark, tmp_path)
    changes = random_changes(Random(4), 100)
    first = _merge(replica, changes)
    second = _merge(replica, changes)
    assert (second.counts["upserted"], second.counts["deleted"]) == (0, 0)
    assert rows(replica.table.read(second)) == rows(replica.table.read(first))
    assert replica.changes_between(first.number, second).isEmpty()


@pytest.mark.parametrize("size", [2, 1_000_001])
def test_partition_change_rewrites_one_bucket_without_duplicates(spark, tmp_path, size):
    replica = _make_replica(spark, tmp_path, range_bucket_expr("key", 250_000))
    inserts_df = spark.range(size).selectExpr(
        "id key", "1 tick", "'c' op", "'north' place"
    )
    initial_version = replica.merge(inserts_df)
    version = _merge(replica, [(1, 2, "u", "south")], Batch("writer", 0))
    assert version.counts == {
        "upserted": 1,
        "deleted": 0,
        "written": min(size, 250_000),
    }
    assert len(set(version.parts) - set(initial_version.parts)) == 1
    assert rows(replica.table.read().filter("key = 1"), "place") == [("south",)]
    assert replica.table.read_partition("north").count() == size - 1
    assert (
        "Exchange" not in replica.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert _merge(replica, [(0, 2, "d", None)], Batch("writer", 0)) == version


def test_change_feed_scans_only_modified_buckets(spark, tmp_path):
    replica = _make_replica(spark, tmp_path, range_bucket_expr("key", 1000))
    _merge(replica, [(key, 1, "c", "north") for key in range(1, 3000, 100)])
    changes_df = replica.changes_between(
        1, _merge(replica, [(1, 2, "d", ""), (2001, 2, "u", "")])
    )
    assert rows(changes_df, "key", "sign") == [(1, -1), (2001, -1), (2001, 1)]
    assert not any("_bucket=1" in path for path in changes_df.inputFiles())


def test_reopened_table_keeps_original_bucketing(spark, tmp_path):
    _merge(
        _make_replica(spark, tmp_path, range_bucket_expr("key", 2)),
        [(5, 1, "c", "north")],
    )
    reopened = _make_replica(spark, tmp_path, range_bucket_expr("key", 1000))
    _merge(reopened, [(5, 2, "u", "south")])
    assert rows(reopened.read()) == [(5, 2, "u", "south")]


def test_purge_removes_only_expired_tombstones(spark, tmp_path):
    replica = _make_replica(spark, tmp_path)
    before = _merge(
        replica, [(1, 1, "u", ""), (2, 4, "d", ""), (3, 5, "d", ""), (4, 10, "u", "")]
    )
    after = replica.purge_tombstones(retention=5)
    assert rows(replica.tombstones(), "key") == [(3,)]
    assert rows(replica.read()) == rows(replica.read(before))
    assert replica.changes_between(before.number, after).isEmpty()


def test_catalog_table_matches_log_replay_after_each_merge(spark, tmp_path):
    replica = _make_replica(
        spark, tmp_path / "replica", hash_bucket_expr("key", 2), retention_ms=0
    )
    schema, rng, log = StructType(), Random(3), []
    for field in StructType.fromDDL(CHANGE_SCHEMA):
        schema.add(
            field.name, field.dataType, metadata={catalog.COMMENT: "Part of a change"}
        )
    catalog.create_database(spark, "replicas", str(tmp_path / "catalog"))
    name = catalog.register_table(replica.table, "replicas", "current", schema)
    for size in (0, 200, 20, 20):
        log += (changes := random_changes(rng, size))
        _merge(replica, changes)
        df = spark.table(name).selectExpr(
            "key", "tick", "op", "IF(_is_empty, '', place) place"
        )
        assert rows(df) == replay_changes(log)


@LAYOUTS
def test_keyed_table_uses_last_write_wins(spark, tmp_path, bucket_by):
    schema = "key bigint, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], bucket_by=bucket_by)
    table.upsert(make_df(spark, [(1, 9), (2, 9), (3, 9), (4, 9)], schema))
    table.exchange(
        make_df(spark, [(1,), (2,)], "key bigint"), make_df(spark, [(2, 0)], schema)
    )
    table.upsert(make_df(spark, [(3, 0)], schema), keep=False)
    assert rows(table.read()) == [(2, 0), (4, 9)]
    assert (2, 0) in rows(table.read_near(make_df(spark, [(2,)], "key bigint")))
    assert table.table.read().count() == 2
