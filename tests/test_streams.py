"""Recovery tests: every streaming job produces the same result when it fails after each write."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rowtide.layers import bronze
from rowtide.layers.warehouse import Warehouse
from rowtide.plans import flow_sql, ingest_sql, streams_sql, topics_sql
from rowtide.sources.archive import DEFAULT_MIN_BATCHES, Archive
from rowtide.sources.landing import LandingZone
from rowtide.sources.topic import (
    ORDER_LINES_TABLE,
    ORDER_LINES_TOPIC,
    STOCK_LEVELS_TABLE,
)
from rowtide.storage.files import Folder
from rowtide.streaming import evolution, price_history, relay
from rowtide.streaming.deliveries import DistinctChanges, SlidingDemand
from rowtide.streaming.edit_sessions import EditSessions
from rowtide.streaming.medallion import Medallion
from rowtide.streaming.monitors import HourlyChanges, QualityAlerts
from rowtide.streaming.order_totals import OrderTotals
from rowtide.streaming.price_history import PriceHistory
from rowtide.streaming.quick_deletes import QuickDeletes
from rowtide.streaming.replicas import TableReplicas
from rowtide.streaming.sales_and_stock import SalesAndStock
from tests.support import assert_same_rows, run_sql

INJECTED_FAILURE_MESSAGE = "stopped for the test"
INCLUDED_TABLES = (ORDER_LINES_TABLE, STOCK_LEVELS_TABLE)

# A scenario prepares its input once and returns a callable that starts or restarts the job.
Scenario = Callable[[Archive, str], Callable[[], DataFrame]]


def _make_envelope_scenario(job_class: type, **options) -> Scenario:
    def prepare(archive: Archive, root: str) -> Callable[[], DataFrame]:
        stream = archive.envelope_stream()

        def run() -> DataFrame:
            job = job_class(archive.spark, root, **options)
            job.start(stream).awaitTermination()
            return job.read()

        return run

    return prepare


def _prepare_landing(archive: Archive, root: str) -> Callable[[], DataFrame]:
    stream = archive.topic_stream(DEFAULT_MIN_BATCHES).filter(
        col("topic") == ORDER_LINES_TOPIC
    )
    zone = LandingZone(f"{root}/landing")

    def run() -> DataFrame:
        log = relay.topic_log(archive.spark, f"{root}/log")
        relay.start_landing(stream, zone, log).awaitTermination()
        landed_df = zone.envelopes(archive.spark)
        assert landed_df.filter("EventProcessedUtcTime IS NULL").isEmpty()
        output_columns = (
            "PartitionId",
            "EventEnqueuedUtcTime",
            "op",
            "ts_ms",
            "source.lsn",
        )
        return landed_df.select(*output_columns, bronze.row_field("id"))

    return run


def _prepare_routing(archive: Archive, root: str) -> Callable[[], DataFrame]:
    stream = archive.topic_stream(DEFAULT_MIN_BATCHES)

    def run() -> DataFrame:
        log = relay.topic_log(archive.spark, f"{root}/log")
        relay.start_routing(stream, INCLUDED_TABLES, root, log).awaitTermination()
        for table in INCLUDED_TABLES:
            output_df = archive.spark.read.parquet(
                f"{root}/{table}", recursiveFileLookup=True
            )
            assert (
                output_df.count()
                == log.read().filter(col("source_table") == table).count()
            )
        grouped_by_route = log.read().groupBy("topic", "route", "source_table")
        return grouped_by_route.agg(count("*").alias("records"))

    return run


def _prepare_replicas(archive: Archive, root: str) -> Callable[[], DataFrame]:
    stream = archive.topic_stream(DEFAULT_MIN_BATCHES)

    def run() -> DataFrame:
        replicas = TableReplicas(archive.spark, root, INCLUDED_TABLES)
        replicas.start(stream).awaitTermination()
        return replicas.read().select(
            "source_table", "record_key", "partition_id", "log_offset"
        )

    return run


def _prepare_evolution(archive: Archive, root: str) -> Callable[[], DataFrame]:
    zone = archive.json_landing(DEFAULT_MIN_BATCHES)

    def run() -> DataFrame:
        table = bronze.bronze_table(archive.spark, root)
        evolution.start_learning(zone, table).awaitTermination()
        return table.read().filter("has_after").select("id", "discount", "channel")

    return run


def _prepare_sales_and_stock(archive: Archive, root: str) -> Callable[[], DataFrame]:
    stream = archive.topic_stream(DEFAULT_MIN_BATCHES)

    def run() -> DataFrame:
        report = SalesAndStock(archive.spark, root)
        report.start(stream).awaitTermination()
        return report.read()

    return run


def _prepare_truncates(archive: Archive, root: str) -> Callable[[], DataFrame]:
    zone = archive.parquet_landing(DEFAULT_MIN_BATCHES, "truncate_envelopes")

    def run() -> DataFrame:
        warehouse = Warehouse(archive.spark, root)
        Medallion(zone, warehouse, bronze_files_per_batch=9, apply_truncates=True).run()
        return warehouse.gold.read()

    return run


def _prepare_flow(
    from_topic: bool, archive: Archive, root: str
) -> Callable[[], DataFrame]:
    topic_stream = archive.topic_stream(DEFAULT_MIN_BATCHES) if from_topic else None
    zone = (
        LandingZone(f"{root}/landing")
        if from_topic
        else archive.json_landing(DEFAULT_MIN_BATCHES)
    )

    def run() -> DataFrame:
        warehouse = Warehouse(archive.spark, root)
        Medallion(zone, warehouse, topic_stream, bronze_files_per_batch=12).run()
        return warehouse.gold.read()

    return run


# Small bucket widths split the test tables into multiple parts, as happens with large tables.
SCENARIOS: dict[str, tuple[Scenario, str]] = {
    "flow_from_topic": (partial(_prepare_flow, True), flow_sql.MEDALLION_FROM_TOPIC),
    "flow_from_files": (partial(_prepare_flow, False), flow_sql.MEDALLION_CONTINUOUS),
    "price_history": (
        _make_envelope_scenario(PriceHistory, bucket_width=40),
        streams_sql.STREAM_PRICE_HISTORY,
    ),
    "order_totals": (
        _make_envelope_scenario(OrderTotals, bucket_width=12),
        streams_sql.STREAM_ORDER_TOTALS,
    ),
    "edit_sessions": (
        _make_envelope_scenario(EditSessions, bucket_width=12),
        streams_sql.STREAM_EDIT_SESSIONS,
    ),
    "deliveries": (
        _make_envelope_scenario(DistinctChanges),
        streams_sql.STREAM_DEDUP_DELIVERIES,
    ),
    "hourly_changes": (
        _make_envelope_scenario(HourlyChanges),
        streams_sql.STREAM_HOURLY_CHANGES,
    ),
    "quality_alerts": (
        _make_envelope_scenario(QualityAlerts),
        streams_sql.STREAM_QUALITY_ALERTS,
    ),
    "sliding_demand": (
        _make_envelope_scenario(SlidingDemand),
        streams_sql.STREAM_SLIDING_DEMAND,
    ),
    "quick_deletes": (
        _make_envelope_scenario(QuickDeletes),
        streams_sql.STREAM_QUICK_DELETES,
    ),
    "sales_and_stock": (_prepare_sales_and_stock, topics_sql.GOLD_SALES_AND_STOCK),
    "truncates": (
        _prepare_truncates,
        "SELECT productno, total_quantity_sold, total_sales_value "
        f"FROM ({flow_sql.SILVER_TRUNCATE}) WHERE layer = 'gold'",
    ),
    "landing": (_prepare_landing, topics_sql.TOPIC_TO_LANDING),
    "routing": (_prepare_routing, topics_sql.TOPIC_ROUTING),
    "replicas": (
        _prepare_replicas,
        "SELECT source_table, record_key, partition_id, log_offset "
        f"FROM ({topics_sql.REPLICATED_MESSAGES})",
    ),
    "evolution": (
        _prepare_evolution,
        f"SELECT id, discount, channel FROM ({ingest_sql.BRONZE_SCHEMA_EVOLUTION})",
    ),
}


def _restart_until_done(
    spark: SparkSession, scenario: Scenario, data_dir: str, root: str
):
    run = scenario(Archive(spark, data_dir), root)
    restart_count = 0
    while True:
        try:
            return run().toArrow(), restart_count
        except (OSError, StreamingQueryException) as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            restart_count += 1


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run all scenarios concurrently, injecting a failure after every successful write."""
    original_publish = Folder.publish

    def publish_then_fail(folder: Folder, staged: str, name: str) -> bool:
        original_publish(folder, staged, name)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with (
        mock.patch.object(Folder, "publish", publish_then_fail),
        mock.patch.object(price_history, "hot_keys", return_value=[1]),
        ThreadPoolExecutor(6) as pool,
    ):
        yield {
            name: pool.submit(
                _restart_until_done,
                spark,
                scenario,
                odd_dir,
                str(tmp_path_factory.mktemp(name)),
            )
            for name, (scenario, _) in SCENARIOS.items()
        }


@pytest.mark.parametrize("name", SCENARIOS)
def test_restarts_cause_no_data_loss_or_duplicates(outcomes, odd_dir, name):
    result, restart_count = outcomes[name].result()
    assert restart_count >= DEFAULT_MIN_BATCHES
    assert_same_rows(result, run_sql(odd_dir, SCENARIOS[name][1]))
