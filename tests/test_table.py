"""Tests for atomic table commits and exactly-once batch writes."""

from unittest import mock

import pytest
from pyspark.sql.types import StructType

from rowtide.storage import ledger
from rowtide.storage.buckets import spans
from rowtide.storage.files import Folder
from rowtide.storage.ledger import Ledger
from rowtide.storage.table import (
    RESET_ALLOWED,
    ResetRefusedError,
    Table,
    WriteConflictError,
)
from rowtide.storage.versions import Batch
from rowtide.streaming import runner
from rowtide.streaming.following import start_table_stream
from tests.support import make_df, rows, stopping_at

SCHEMA = "n bigint, place string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="place")


def _numbers(spark, *numbers: int):
    return make_df(spark, [(n, "here") for n in numbers], SCHEMA)


def _reopened(table: Table, **options) -> Table:
    return Table(
        table.spark, table.folder.path, SCHEMA, partition_by="place", **options
    )


def test_batch_replay_is_idempotent_after_restart(spark, table):
    table.append(_numbers(spark, 1), Batch("first", 0))
    reopened_table = _reopened(table)
    reopened_table.append(_numbers(spark, 1), Batch("first", 0))
    reopened_table.append(_numbers(spark, 2), Batch("second", 0))
    assert rows(table.read(), "n") == [(1,), (2,)]
    assert rows(table.history(), "number", "operation") == [
        (1, "append"),
        (2, "append"),
    ]


def test_failed_write_is_not_visible_and_leaves_no_files(spark, table):
    table.append(_numbers(spark, 1))
    with stopping_at(Folder, "publish"):
        table.replace(_numbers(spark, 2), Batch("writer", 0))
    assert rows(_reopened(table).read(), "n") == [(1,)]
    assert table.folder.children() == ["_version=1"]


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.append(_numbers(spark, 1))
    snapshot_df = table.read()
    table.replace(_numbers(spark, 2))
    assert (rows(snapshot_df, "n"), rows(table.read(), "n")) == ([(1,)], [(2,)])


def test_edge_case_partition_values_round_trip_and_support_partition_reads(
    spark, table
):
    places = [
        None,
        "",
        " ",
        "007",
        "7",
        "a/b=c%2F'",
        "Новь",
        "null",
        "x" * 300,
        "x" * 301,
    ]
    table.append(make_df(spark, enumerate(places), SCHEMA))
    assert rows(table.read()) == list(enumerate(places))
    for place in (None, "", "007", "x" * 300):
        assert rows(table.read_partition(place)) == [(places.index(place), place)]


def test_replace_with_stale_base_version_raises_write_conflict(spark, table):
    base_version = table.append(_numbers(spark, 1))
    _reopened(table).append(_numbers(spark, 2))
    with pytest.raises(WriteConflictError):
        table.replace(_numbers(spark, 3), base=base_version)
    assert rows(table.read(), "n") == [(1,), (2,)]


def test_compaction_preserves_concurrent_append(spark, table):
    for n in (1, 2):
        table.append(_numbers(spark, n))
    original_publish = table.folder.publish

    def append_then_publish(*names: str) -> bool:
        _reopened(table).append(_numbers(spark, 3), Batch("other", 0))
        return original_publish(*names)

    with mock.patch.object(table.folder, "publish", append_then_publish):
        compacted_version = table.compact()
    assert sorted(
        table.read(parts=[part]).count() for part in compacted_version.parts
    ) == [1, 2]
    assert rows(table.read(), "n") == [(1,), (2,), (3,)]


def test_compaction_does_not_affect_streaming_reads(spark, table, tmp_path):
    seen = []

    def run_stream() -> None:
        stream = table.read_stream()
        checkpoint = str(tmp_path / "checkpoint")
        query = runner.start(
            stream, checkpoint, lambda df, _: seen.extend(rows(df, "n"))
        )
        query.awaitTermination()

    table.append(_numbers(spark, 1))
    run_stream()
    table.append(_numbers(spark, 2))
    table.compact()
    table.append(_numbers(spark, 3))
    run_stream()
    assert seen == [(1,), (2,), (3,)]
    assert len(table.read().inputFiles()) == 2


def test_existing_rows_are_read_with_widened_schema(spark, table):
    widened_schema = StructType.fromDDL("n double, place string, note string")
    table.append(_numbers(spark, 1))
    table.alter(widened_schema)
    table.append(make_df(spark, [(2.5, "here", "new")], widened_schema))
    assert rows(_reopened(table).read()) == [(1.0, "here", None), (2.5, "here", "new")]


def test_reset_clears_rows_and_streaming_progress(spark, table):
    table.append(_numbers(spark, 1), Batch("writer", 0))
    checkpoint = table.checkpoint("stream")
    table.reset()
    table.append(_numbers(spark, 2), Batch("writer", 0))
    assert rows(table.read(), "n") == [(2,)]
    assert table.checkpoint("stream") != checkpoint


def test_reset_protection_persists_in_table_properties(table):
    _reopened(table, properties={RESET_ALLOWED: "false"}).create()
    with pytest.raises(ResetRefusedError, match="refuses a full refresh"):
        table.reset()


def test_writer_cleans_up_only_its_own_rewrites(spark, table):
    table.replace(_numbers(spark, 1))
    no_retention_table = _reopened(table, retention_ms=-1)
    no_retention_table.replace(_numbers(spark, 2))
    no_retention_table.replace(_numbers(spark, 3))
    assert no_retention_table.superseded_folders() == [
        f"{table.folder.path}/_version=1/_origin=rewrite"
    ]
    assert rows(_reopened(table).history(), "number") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_compacted_appends_are_deleted_after_all_streams_consume_them(
    spark, table, tmp_path, files_per_batch
):
    source = _reopened(table, retention_ms=0)
    early_target, late_target = (
        Table(spark, str(tmp_path / name), SCHEMA) for name in ("early", "late")
    )

    def catch_up(target: Table) -> None:
        schema = source.current().schema()
        start_table_stream(
            source, schema, target, target.append, None, files_per_batch
        ).awaitTermination()

    def count_data_files() -> int:
        return len(list((tmp_path / "table").rglob("*.parquet")))

    source.append(_numbers(spark, 0))
    catch_up(early_target)
    for n in range(1, 5):
        source.append(_numbers(spark, n))
    source.compact()
    source.append(_numbers(spark, 5))
    assert count_data_files() == 7
    catch_up(early_target)
    source.clear()
    assert count_data_files() == len(source.folder.matching("_version=*")) == 2

    with mock.patch.object(
        Table, "version", autospec=True, side_effect=Table.version
    ) as version_spy:
        catch_up(late_target)
    assert version_spy.call_count <= 2
    source.append(_numbers(spark, 6))
    for target in (early_target, late_target):
        catch_up(target)
        assert rows(target.read(), "n") == [(n,) for n in range(7)]


def test_commit_persists_write_metrics(spark, table):
    version = table.append(_numbers(spark, 1, 5), measures={"total": "sum(n)"})
    assert (
        _reopened(table).current().counts
        == version.counts
        == {"total": 6, "written": 2}
    )


def test_ledger_finds_unseen_rows_by_scanning_only_matching_buckets(spark, tmp_path):
    ledger_table = Ledger(spark, str(tmp_path), SCHEMA, bucket_by=spans("n", 4))
    ledger_table.append(make_df(spark, [(1, "old")], SCHEMA))
    ledger_table.append(make_df(spark, [(8, None), (9, "a")], SCHEMA))
    batch_df = make_df(spark, [(8, None), (9, "b"), (9, "b"), (10, None)], SCHEMA)
    assert rows(ledger_table.unseen(batch_df, ["n", "place"], near=["n"])) == [
        (9, "b"),
        (10, None),
    ]
    assert all(
        "_version=2" in path
        for path in ledger_table.matching(batch_df, ["n"]).inputFiles()
    )


def test_ledger_compacts_automatically(spark, tmp_path):
    ledger_table = Ledger(spark, str(tmp_path), SCHEMA, bucket_by=spans("n", 4))
    with mock.patch.object(ledger, "MAX_SMALL_PARTS", 3):
        part_counts = [
            len(ledger_table.append(_numbers(spark, n)).parts) for n in range(4)
        ]
    assert part_counts == [1, 2, 1, 2]
    assert rows(ledger_table.read(), "n") == [(0,), (1,), (2,), (3,)]
