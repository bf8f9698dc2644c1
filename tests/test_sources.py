"""Tests for landing folders, topics and archives. All records, even malformed ones, are synthetic."""

import json
import os
from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from rowtide.layers import bronze
from rowtide.session import (
    SHARED_FOLDER_SETTING,
    new_workspace_path,
    scratch,
    get_shared_folder,
    tune_session,
)
from rowtide.sources import landing, large_files, topic
from rowtide.sources.archive import Archive, restore_files
from rowtide.sources.landing import LandingZone
from rowtide.sources.listing import list_files
from rowtide.streaming import evolution, runner
from rowtide.streaming.medallion import start_bronze
from tests.support import change, make_df, land, rows

FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"


@pytest.fixture
def tiny_pieces(monkeypatch) -> None:
    """Lower the size thresholds so that every file is read as a large file."""
    monkeypatch.setattr(landing, "SPREAD_ABOVE_BYTES", 0)
    monkeypatch.setattr(large_files, "PIECE_BYTES", 7)
    monkeypatch.setattr(large_files, "RANGE_BYTES", 333)


def test_listing_finds_empty_files_in_nested_folders(spark, tmp_path):
    expected = [(f"{a}/{b}/c.json", 3 * b) for a in "xy" for b in range(2)]
    for name, size in expected:
        land(tmp_path, name, *[{}] * (size // 3))
    for hidden_path in ("x/.c.json.crc", "_uploading/c.json"):
        land(tmp_path, hidden_path, {})
    files_df = list_files(spark, str(tmp_path), folders_per_task=2)
    assert rows(files_df.filter("NOT hidden"), "path", "size_bytes") == expected
    assert rows(files_df.filter("hidden"), "path") == [("_uploading/c.json",)]


def test_large_json_lines_file_is_split_across_tasks(spark, tmp_path, tiny_pieces):
    land(tmp_path, "large.json", *(change("c", line_id, 0) for line_id in range(50)))
    df = (
        LandingZone(str(tmp_path))
        .envelopes(spark)
        .withColumn("task", spark_partition_id())
    )
    ids, tasks = zip(*rows(df, "after.id", "task"))
    assert ids == tuple(range(50)) and len(set(tasks)) > 3


def test_stream_does_not_read_large_file_as_single_value(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "SPREAD_ABOVE_BYTES", 1000)
    session = spark.newSession()
    records = [change("c", line_id, 0) for line_id in range(20)]
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    land(tmp_path / "landing", "lines.json", *records)
    land(tmp_path / "landing", "array.json", records)
    land(tmp_path / "landing", "10:00.json", records[0])
    table = bronze.bronze_table(session, str(tmp_path / "bronze"))
    start_bronze(LandingZone(str(tmp_path / "landing")), table).awaitTermination()
    counts_df = table.read().groupBy("path").count()
    assert rows(counts_df) == [
        ("10:00.json", 1),
        ("array.json", 20),
        ("lines.json", 20),
    ]


def test_array_truncated_at_any_offset_yields_exactly_its_complete_records(spark):
    names = ('a"}, {"', "🎁\\", "]")
    texts = [
        json.dumps({"after": {"productname": n}}, indent=1, ensure_ascii=False)
        for n in names
    ]
    full_array = f" [ {texts[0]} ,\r\n7, {texts[1]},{texts[2]}]"
    contents = [full_array[:length] for length in range(len(full_array))] + [
        f"{full_array} and more"
    ]
    files = [
        (content, len(content), content)
        for content in (*contents, full_array, texts[0])
    ]
    repaired_df = landing.repair_malformed_arrays(
        make_df(spark, files, "path string, size int, content string")
    )
    valid_df = landing.parse_json_envelopes(repaired_df).filter("fault IS NULL")
    expected = [
        (c, name) for c in contents for name, text in zip(names, texts) if text in c
    ]
    assert rows(valid_df, "path", "after.productname") == sorted(expected)


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path):
    zone = LandingZone(str(tmp_path / "landing"))
    seen = []
    for line_id in (1, 2):
        land(tmp_path / "landing", f"{line_id}.json", change("c", line_id, 0))
        if line_id == 2:
            os.utime(tmp_path / "landing/2.json", (1_000_000, 1_000_000))
        stream = zone.envelopes(spark, stream=True)
        checkpoint = str(tmp_path / "checkpoint")
        query = runner.start(
            stream, checkpoint, lambda df, _: seen.extend(rows(df, "after.id"))
        )
        query.awaitTermination()
    assert seen == [(1,), (2,)]


def test_schema_evolution_adds_and_widens_columns_across_restarts(spark, tmp_path):
    zone = LandingZone(str(tmp_path / "landing"))
    for line_id, fields in enumerate(
        ({}, {"discount": 5}, {"discount": 0.5, "OP": True})
    ):
        land(tmp_path / "landing", f"{line_id}.json", change("c", line_id, 0, **fields))
        table = bronze.bronze_table(spark, str(tmp_path / "bronze"))
        evolution.start_learning(zone, table).awaitTermination()
    assert rows(table.read(), "id", "op", "discount", "OP_") == [
        ("0", "c", None, None),
        ("1", "c", 5.0, None),
        ("2", "c", 0.5, True),
    ]
    assert rows(evolution.get_schema_changes(table)) == [
        (1, "discount", None, "bigint"),
        (2, "OP_", None, "boolean"),
        (2, "discount", "bigint", "double"),
    ]


def test_fields_over_column_limit_are_rescued_and_counted(spark, tmp_path):
    fields = {f"field{i}": i for i in range(1001)}
    records = change("c", 1, 0, **fields), change("c", 2, 0, field9=1)
    land(tmp_path / "landing", "wide.json", *records)
    table = bronze.bronze_table(spark, str(tmp_path / "bronze"))
    evolution.start_learning(
        LandingZone(str(tmp_path / "landing")), table
    ).awaitTermination()
    assert table.current().counts.items() >= {"written": 2, "rescued": 1}.items()
    stored_row = (
        table.read().filter("id = '1'").select("extra_fields", "field9").first()
    )
    assert tuple(stored_row) == (
        {name: str(value) for name, value in fields.items()},
        9,
    )


def test_converts_kafka_rows_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    arrival_time = datetime(2024, 3, 10, 2, 30)
    kafka_rows = [(b'{"id":7}', None, "lines", 3, 41, arrival_time.replace(tzinfo=UTC))]
    records_df = topic.from_kafka_rows(make_df(spark, kafka_rows, schema))
    assert rows(records_df) == [("lines", 3, 41, arrival_time, '{"id":7}', None)]


def test_prefilter_keeps_table_name_with_unicode_escapes(spark):
    payload = json.dumps({"source": {"schema": "public", "table": "stock_levels"}})
    values = [
        payload,
        payload.replace("_", "\\u005f"),
        payload.replace("stock", "noise"),
        None,
    ]
    filtered_df = topic.prefilter_by_table(
        make_df(spark, zip(values), "record_value string"), topic.STOCK_LEVELS_TABLE
    )
    assert rows(filtered_df) == sorted(zip(values[:2]))


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, [("../outside.json", datetime(2024, 3, 1), "{}")], FILE_SCHEMA
    )
    with pytest.raises(Exception, match="leaves the landing folder"):
        restore_files(files_df, str(tmp_path / "landing"))
    assert not (tmp_path / "outside.json").exists()


def test_workspace_uses_shared_folder_and_scratch_is_cleaned_up(spark):
    assert get_shared_folder(spark) == spark.conf.get(SHARED_FOLDER_SETTING)
    assert new_workspace_path(spark, "trial").startswith(get_shared_folder(spark))
    with scratch(spark.range(3)) as scratch_df:
        path = scratch_df.inputFiles()[0].removeprefix("file://")
        assert path.startswith(get_shared_folder(spark)) and scratch_df.count() == 3
    assert not os.path.exists(path)


def test_missing_shared_folder_raises_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_reading_archive_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Archive(session, odd_dir).json_landing()
    assert session.conf.getAll == original_conf


def test_tune_session_preserves_explicit_settings(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(conf_key, "256m")
    tune_session(session)
    assert session.conf.get(conf_key) == "256m"


def test_tune_session_does_not_set_max_partition_bytes_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value, session.sparkContext.master = None, "yarn"
    tune_session(session)
    changed_keys = [call.args[0] for call in session.conf.set.call_args_list]
    assert changed_keys and "spark.sql.files.maxPartitionBytes" not in changed_keys
