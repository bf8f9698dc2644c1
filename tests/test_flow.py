"""End-to-end pipeline tests, from landing files to gold, on a few synthetic order lines."""

import json
import math
import re
import time
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from rowtide.functions.clock import DAY_MS
from rowtide.layers import bronze, silver
from rowtide.layers.warehouse import TableNames, Warehouse
from rowtide.plans.results import get_commit_metrics
from rowtide.reports import sales
from rowtide.schemas import TOPIC_RECORD
from rowtide.sources.file_stream import build_file_stream_reader
from rowtide.sources.landing import LandingZone
from rowtide.storage import catalog
from rowtide.storage.files import Folder
from rowtide.storage.table import ResetRefusedError, WriteConflictError
from rowtide.streaming.evolution import get_schema_changes
from rowtide.streaming.medallion import Medallion, topic_log
from tests.support import change, envelopes, make_df, land, rows

FIRST_FILE = (
    change("r", 1, 0),
    change("r", 2, 0, productno=20, quantity=1),
    change("c", 3, 1, productno=30, quantity=2),
    change("c", 4, 1, productno=30, quantity=-2),
)
SECOND_FILE = (
    change("u", 1, 5, productno=40, country="Lemuria"),
    change("u", 1, 3, quantity=99),
    change("d", 2, 5),
    change("u", 3, 5, price=None),
)
FIRST_GOLD = [(10, 4, 10.0), (20, 1, 2.5), (30, 0, 0.0)]
SECOND_GOLD = [(30, 0, 0.0), (40, 4, 10.0)]


@pytest.fixture
def landing(tmp_path):
    land(tmp_path / "landing", "first.json", *FIRST_FILE)
    return tmp_path / "landing"


@pytest.fixture
def new_flow(spark, tmp_path, landing):
    """Return a factory that rebuilds the pipeline on the same directories to simulate a restart."""

    def build_pipeline(retention_ms: int = DAY_MS, **options) -> Medallion:
        names = TableNames("changes", "lines", "sales")
        warehouse = Warehouse(spark, str(tmp_path), names, 2, retention_ms)
        return Medallion(LandingZone(str(landing)), warehouse, **options)

    return build_pipeline


def _get_table_versions(pipeline: Medallion) -> list[int]:
    return [table.current().number for table in pipeline.warehouse.tables.values()]


def test_incremental_run_ingests_only_new_files_and_logs_metrics(new_flow, landing):
    new_flow().run()
    assert rows(new_flow().warehouse.gold.read()) == FIRST_GOLD
    land(landing, "later/second.json", *SECOND_FILE)
    (landing / "later/cut.json").write_text('[{"op": "c"')
    pipeline = new_flow()
    pipeline.run()
    assert rows(pipeline.warehouse.gold.read()) == SECOND_GOLD
    assert rows(pipeline.warehouse.row_counts()) == [
        ("bronze", 8),
        ("gold", 2),
        ("silver", 3),
    ]

    log_df = pipeline.warehouse.run_log().filter("version = 3 AND duration_ms >= 0")
    metric_columns = (
        "rows_read",
        "rows_dropped",
        "rows_upserted",
        "rows_deleted",
        "dropped_for",
    )
    assert rows(log_df, "layer", *metric_columns) == [
        ("bronze", 5, 1, None, None, '{"broken_array":1}'),
        ("gold", 3, None, None, None, "{}"),
        ("silver", 4, 1, 1, 1, '{"valid_price":1}'),
    ]

    versions = _get_table_versions(pipeline)
    new_flow().run()
    assert _get_table_versions(pipeline) == versions


def test_streaming_pipeline_keeps_catalog_tables_up_to_date(spark, new_flow, landing):
    def wait_for_gold(expected: list[tuple]) -> None:
        deadline = time.monotonic() + 120
        while rows(spark.table("live_shop.sales")) != expected:
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.5)

    queries = new_flow(database="live_shop").start("1 second")
    try:
        wait_for_gold(FIRST_GOLD)
        land(landing, ".second.json", *SECOND_FILE)
        (landing / ".second.json").rename(landing / "second.json")
        wait_for_gold(SECOND_GOLD)
    finally:
        for query in queries:
            query.stop()
    assert rows(spark.table("live_shop.lines"), "id", "country")[0] == ("1", "Lemuria")


def test_topic_run_log_reports_dropped_records_by_reason(spark, tmp_path):
    audit_change = change("d", 1, 9) | {
        "source": {"schema": "audit", "table": "order_lines"}
    }
    values = (
        *map(json.dumps, (*FIRST_FILE, audit_change, {"ts_ms": 1})),
        None,
        '{"op":',
    )
    messages = [
        ("lines", 0, n, datetime(2024, 3, 1), None, text)
        for n, text in enumerate(values)
    ]
    make_df(spark, messages * 2, TOPIC_RECORD).write.parquet(str(tmp_path / "topic"))
    stream_df = build_file_stream_reader(spark, TOPIC_RECORD).parquet(
        str(tmp_path / "topic")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    Medallion(LandingZone(str(tmp_path / "landing")), warehouse, stream_df).run()
    assert rows(warehouse.gold.read()) == FIRST_GOLD
    log_df = warehouse.run_log(topic=topic_log(warehouse)).filter("layer = 'topic'")
    assert rows(log_df, "rows_read", "rows_dropped", "dropped_for") == [
        (8, 4, '{"tombstone":1,"unreadable":1,"heartbeat":1,"excluded":1}')
    ]


def test_after_only_mode_does_not_apply_deletes(new_flow, landing):
    land(landing, "second.json", *SECOND_FILE)
    pipeline = new_flow(after_only=True)
    pipeline.run()
    assert rows(pipeline.warehouse.gold.read()) == [(20, 1, 2.5), *SECOND_GOLD]


def test_full_refresh_clears_tombstones_and_is_rejected_for_gold(new_flow, landing):
    land(landing, "second.json", *SECOND_FILE)
    new_flow().run()
    land(landing, "second.json")
    pipeline = new_flow()
    versions = _get_table_versions(new_flow())
    with pytest.raises(ResetRefusedError, match="reset.allowed=false"):
        pipeline.full_refresh("bronze", "gold")
    assert _get_table_versions(pipeline) == versions

    pipeline.full_refresh("bronze", "silver")
    assert pipeline.warehouse.silver.tombstones().isEmpty()
    assert rows(pipeline.warehouse.gold.read()) == SECOND_GOLD
    land(landing, "third.json", change("d", 1, 9))
    new_flow().run()
    assert rows(pipeline.warehouse.gold.read()) == FIRST_GOLD[1:]


def test_silver_can_be_rebuilt_after_bronze_compaction_and_vacuum(
    new_flow, landing, tmp_path
):
    pipeline = new_flow(retention_ms=0)
    with mock.patch.object(bronze, "MAX_SMALL_LOADS", 2):
        pipeline.run()
        land(landing, "second.json", *SECOND_FILE)
        pipeline.run()
    assert len(pipeline.warehouse.bronze.current().parts) == 1
    land(landing, "third.json", change("c", 5, 0))
    pipeline.run()
    assert len(list((tmp_path / "changes").glob("*/_origin=load-0"))) == 1
    expected = rows(pipeline.warehouse.silver.read())
    new_flow().full_refresh("silver")
    assert rows(pipeline.warehouse.silver.read()) == expected != []


def test_pipeline_tolerates_write_conflict_during_compaction(new_flow):
    pipeline = new_flow()
    with mock.patch.object(
        pipeline.warehouse.bronze, "compact", side_effect=WriteConflictError
    ):
        pipeline.run()
    assert pipeline.warehouse.bronze.read().count() == len(FIRST_FILE)


def test_cleaned_table_has_properties_and_exact_metrics_after_restart(
    spark, new_flow, landing
):
    new_flow(keep_cleaned=True).run()
    land(landing, "second.json", *SECOND_FILE, change("U", None, 0))
    pipeline = new_flow(keep_cleaned=True, database="clean_shop")
    pipeline.run()
    cleaned = pipeline.warehouse.cleaned
    metrics = {
        name: n
        for name, n in get_commit_metrics(spark, cleaned.folder.path).items()
        if n
    }
    rule_failures = {"valid_price": 1, "valid_id": 1, "known_op": 1}
    assert metrics == {"read": 9, "dropped": 2, "written": 7, **rule_failures}
    assert cleaned.read().count() == 7
    assert cleaned.current().properties["quality"] == "silver"
    assert cleaned.current().properties["comment"]
    assert len(spark.catalog.listTables("clean_shop")) == 3


def test_schema_evolution_adds_columns_and_widens_types_across_restarts(
    new_flow, landing
):
    for index, fields in enumerate(
        ({"discount": 5}, {"discount": 0.5, "gift wrap": True})
    ):
        land(landing, f"{index}.json", change("u", 1 + index, 9, **fields))
        (pipeline := new_flow(learn_schema=True)).run()
    expected = [(1, 5.0, None), (2, 0.5, True), (3, None, None), (4, None, None)]
    assert (
        rows(pipeline.warehouse.silver.read(), "id", "discount", "gift_wrap")
        == expected
    )
    assert rows(pipeline.warehouse.gold.read()) == [(10, 8, 20.0), (30, 0, 0.0)]
    for table in (pipeline.warehouse.bronze, pipeline.warehouse.silver.table):
        assert (2, "discount", "bigint", "double") in rows(get_schema_changes(table))


def _retry_with_commit_failures(apply_correction: Callable[[], object]) -> None:
    """Retry a correction until it succeeds, injecting a failure after each distinct commit."""
    original_publish = Folder.publish
    failed_steps = set()

    def publish_then_fail(folder: Folder, staged: str, name: str) -> bool:
        published = original_publish(folder, staged, name)
        step = (
            folder.path,
            json.loads(folder.read_text(f"{name}/commit.json"))["operation"],
        )
        if step not in failed_steps:
            failed_steps.add(step)
            raise InterruptedError
        return published

    with mock.patch.object(Folder, "publish", publish_then_fail):
        while True:
            with suppress(InterruptedError):
                apply_correction()
                assert len(failed_steps) >= 4
                return


def test_withdrawn_load_is_rolled_back_and_not_reingested(new_flow, landing):
    enqueue_metadata = {"EventEnqueuedUtcTime": "2024-04-04T10:00"}
    bad_records = [record | enqueue_metadata for record in SECOND_FILE]
    land(landing, "bad.json", *bad_records, change("c", 7, 5) | enqueue_metadata)
    new_flow().run()
    _retry_with_commit_failures(lambda: new_flow().withdraw_load("2024-04-04"))
    pipeline = new_flow()
    versions = _get_table_versions(new_flow())
    pipeline.withdraw_load("2024-04-04")
    assert _get_table_versions(pipeline) == versions
    land(landing, "again.json", *bad_records)
    pipeline.run()
    assert pipeline.warehouse.bronze.current().counts["excluded"] == 4
    assert rows(pipeline.warehouse.row_counts()) == [
        ("bronze", 4),
        ("gold", 3),
        ("silver", 4),
    ]
    assert rows(pipeline.warehouse.gold.read()) == FIRST_GOLD
    assert pipeline.warehouse.silver.tombstones().isEmpty()


def test_erased_customer_is_purged_and_not_reingested(
    spark, new_flow, landing, tmp_path
):
    to_erase = [
        change("c", line_id, 0, customerno=9, productno=50) for line_id in (7, 8, None)
    ]
    updates = change("u", 7, 1, customerno=None, productno=50), change(
        "u", 8, 1, productno=60
    )
    land(landing, "theirs.json", *to_erase, *updates)
    pipeline = new_flow(keep_cleaned=True, database="erasing_shop")
    pipeline.run()
    assert pipeline.erase_customers([9]) == []
    tables = pipeline.warehouse.bronze, pipeline.warehouse.silver.table
    assert [table.current().counts["removed"] for table in tables] == [4, 1]
    for file in tmp_path.rglob("*.parquet"):
        assert 50 not in pq.ParquetFile(file).read().to_pydict().get("productno", ())

    versions = _get_table_versions(pipeline)
    pipeline.erase_customers([9])
    assert _get_table_versions(pipeline) == versions
    land(landing, "again.json", *to_erase, updates[0], change("c", 7, 99, productno=70))
    new_flow().run()
    assert rows(pipeline.warehouse.gold.read()) == [
        *FIRST_GOLD,
        (60, 4, 10.0),
        (70, 4, 10.0),
    ]
    assert pipeline.warehouse.bronze.read().count() == 6


def test_erasure_completes_after_interruptions(new_flow, landing):
    history = change("c", 7, 0, customerno=9), change("u", 7, 1, customerno=None)
    land(landing, "theirs.json", *history)
    new_flow().run()
    _retry_with_commit_failures(lambda: new_flow().erase_customers([9]))
    assert rows(new_flow().warehouse.gold.read()) == FIRST_GOLD
    assert new_flow().warehouse.bronze.read().count() == 4


def test_gold_aggregates_extreme_prices_and_retracts_them_exactly(spark, tmp_path):
    cases = [(0.1234564, 10**6), (4e-7, 10**7), (1e12, 3), (1e300, 2)]
    cases += [(-math.inf, 1), (math.nan, 1)]
    extreme = [
        change("c", n, 0, productno=n, price=p, quantity=q)
        for n, (p, q) in enumerate(cases)
    ]
    baseline = [change("c", 100 + n, 0, productno=n) for n in range(len(cases))]
    totals = [123466.4, 14, 3e12 + 10, 2e300, -math.inf, math.nan]
    expected = pytest.approx(totals, 1e-15, nan_ok=True)
    warehouse = Warehouse(spark, str(tmp_path), retention_ms=0)

    def get_totals_after(*records: dict) -> list[float]:
        warehouse.merge_log(envelopes(spark, *records))
        warehouse.gold.update()
        return [value for _, _, value in rows(warehouse.gold.read())]

    get_totals_after(*baseline)
    assert get_totals_after(*extreme) == expected
    top_products = sales.get_top_products_by_country(warehouse.silver.read())
    assert [
        value for _, value in rows(top_products, "productno", "total_sales_value")
    ] == expected
    assert get_totals_after(*(change("d", n, 1) for n in range(len(cases)))) == [
        10.0
    ] * len(cases)


def test_gold_applies_multiple_merges_in_one_update(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_log(envelopes(spark, *FIRST_FILE))
    warehouse.gold.update()
    for record in SECOND_FILE:
        warehouse.merge_log(envelopes(spark, record))
    assert warehouse.gold.update().counts["read"] == 3
    assert rows(warehouse.gold.read()) == SECOND_GOLD


def test_backfill_ingests_each_file_exactly_once(spark, tmp_path, landing):
    table = bronze.bronze_table(spark, str(tmp_path / "bronze"))
    zone = LandingZone(str(landing))
    bronze.backfill(table, zone)
    land(landing, "a+b 100%/copy.json", *FIRST_FILE)
    for _ in range(2):
        bronze.backfill(table, zone)
    counts_by_file = table.read().groupBy("path").count()
    assert rows(counts_by_file) == [("a+b 100%/copy.json", 4), ("first.json", 4)]


def test_parquet_backfill_ingests_only_new_files(spark, tmp_path):
    table = bronze.bronze_table(spark, str(tmp_path / "bronze"))
    zone = LandingZone(str(tmp_path / "landing"), "parquet")
    for records in (FIRST_FILE, SECOND_FILE[:1], ()):
        envelopes(spark, *records).write.mode("append").parquet(zone.folder)
        assert bronze.backfill(table, zone).counts["written"] == len(records)
    assert table.read().count() == 5


def test_local_source_timestamps_are_converted_to_utc(spark):
    df = bronze.bronze_rows(
        envelopes(spark, change("c", 1, 0)), clock_zone="Asia/Tokyo"
    )
    assert rows(bronze.to_bronze_schema(df), "operation_date") == [
        (datetime(2024, 2, 29, 15),)
    ]


def test_catalog_tables_track_commits_while_old_files_are_vacuumed(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path), retention_ms=0)
    for records in (FIRST_FILE, SECOND_FILE):
        names = warehouse.publish("published_shop")
        bronze.load(warehouse.bronze, bronze.bronze_rows(envelopes(spark, *records)))
        warehouse.merge_log(envelopes(spark, *records))
        warehouse.gold.update()
    assert len(list(tmp_path.glob("product_sales/*/_origin=*"))) == 1

    columns = spark.catalog.listColumns(names["silver"])
    assert [c.name for c in columns if c.isPartition and c.name[0] != "_"] == [
        "country"
    ]
    moved_df = spark.table(names["silver"]).filter("country = 'Lemuria'")
    moved_df.explain("formatted")
    assert re.search(
        r"PartitionFilters:.*country#\d+ = Lemuria", capsys.readouterr().out
    )
    assert rows(moved_df, "id") == [("1",)]
    assert len(spark.catalog.listTables("published_shop")) == 3
    assert spark.table(names["bronze"]).count() == 8
    assert rows(spark.table(names["silver"]), "id") == [("1",), ("3",), ("4",)]
    assert (
        rows(spark.table(names["gold"]), *warehouse.gold.read().columns) == SECOND_GOLD
    )
    assert (
        spark.catalog.getTable(names["silver"]).description
        == silver.PROPERTIES["comment"]
    )
    assert ("reset.allowed", "false") in rows(
        spark.sql(f"SHOW TBLPROPERTIES {names['gold']}")
    )

    metadata_df = catalog.describe_tables(spark, names)
    assert rows(
        metadata_df.filter("comment <> ''").groupBy("layer", "quality").count()
    ) == [
        ("bronze", "bronze", 12),
        ("gold", None, 3),
        ("silver", "silver", 10),
    ]
    assert rows(metadata_df.filter("is_partition"), "column_name") == [
        ("country",),
        ("country",),
    ]


def test_vacuum_preserves_directories_referenced_by_catalog(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path), retention_ms=0)
    for records in (FIRST_FILE, SECOND_FILE):
        writer.merge_log(envelopes(spark, *records))
        writer.gold.update()
        if records is FIRST_FILE:
            names = Warehouse(spark, str(tmp_path)).publish("frozen_shop")
    assert rows(spark.table(names["gold"])) == FIRST_GOLD
    assert spark.table(names["silver"]).count() == 4
