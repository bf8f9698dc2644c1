"""Jobs that consume the connector's topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rowtide.layers import bronze
from rowtide.plans.results import materialize_table
from rowtide.reports import topics
from rowtide.schemas import ENVELOPE, prune_schema
from rowtide.session import new_workspace_path
from rowtide.sources.archive import DEFAULT_MIN_BATCHES, Archive
from rowtide.sources.landing import LandingZone
from rowtide.sources.topic import (
    ORDER_LINES_TABLE,
    ORDER_LINES_TOPIC,
    STOCK_LEVELS_TABLE,
)
from rowtide.streaming import relay
from rowtide.streaming.replicas import TableReplicas
from rowtide.streaming.sales_and_stock import SalesAndStock

INCLUDED_TABLES = (ORDER_LINES_TABLE, STOCK_LEVELS_TABLE)


def topic_to_landing(
    spark: SparkSession, data_dir: str, file_format: str = "json"
) -> DataFrame:
    """Stream the order-line topic into a landing zone and return the landed records."""
    root = new_workspace_path(spark, "relay")
    zone = LandingZone(f"{root}/landing", file_format)
    records = (
        Archive(spark, data_dir)
        .topic_stream()
        .filter(col("topic") == ORDER_LINES_TOPIC)
    )
    relay.start_landing(
        records, zone, relay.topic_log(spark, f"{root}/log")
    ).awaitTermination()
    columns = ("PartitionId", "EventEnqueuedUtcTime", "op", "ts_ms", "source.lsn")
    landed = zone.envelopes(
        spark, schema=prune_schema(ENVELOPE, *columns, "before.id", "after.id")
    )
    return landed.select(*columns, bronze.row_field("id"))


def topic_routing(
    spark: SparkSession,
    data_dir: str,
    included_tables: tuple[str, ...] = INCLUDED_TABLES,
) -> DataFrame:
    """Route the multi-table stream to one folder per included table and count records per route."""
    root = new_workspace_path(spark, "routing")
    log = relay.topic_log(spark, f"{root}/log")
    records = Archive(spark, data_dir).topic_stream()
    relay.start_routing(
        records, included_tables, f"{root}/tables", log
    ).awaitTermination()
    return (
        log.read()
        .groupBy("topic", "route", "source_table")
        .agg(count("*").alias("records"))
    )


def multi_table_replicas(
    spark: SparkSession,
    data_dir: str,
    included_tables: tuple[str, ...] = INCLUDED_TABLES,
) -> DataFrame:
    """Replicate each included table from the multi-table stream by message key, as JSON rows."""
    replicas = TableReplicas(
        spark, new_workspace_path(spark, "replicas"), included_tables
    )
    replicas.start(
        Archive(spark, data_dir).topic_stream(DEFAULT_MIN_BATCHES)
    ).awaitTermination()
    return replicas.read().select(
        "source_table",
        "record_key",
        "op",
        "source_ts_ms",
        "partition_id",
        "log_offset",
        "row_json",
    )


def topic_decode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the order-line topic's values as typed changes, counting the unparsable ones."""
    decoded = topics.decode(Archive(spark, data_dir).topic_records())
    metrics = {"unparsable": "count_if(NOT readable)"}
    return materialize_table(decoded, "decoded", target, metrics, keep="readable").drop(
        "readable"
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid order-line messages to a dead-letter table, with their offset and reason."""
    return materialize_table(
        topics.dead_letters(Archive(spark, data_dir).topic_records()), "dead_letters"
    )


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate broker log compaction: keep the latest record per key in the archived topics."""
    return topics.compact_topic(Archive(spark, data_dir).topic_records())


def topic_compaction_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines that would be wrong in a replica rebuilt from the compacted topic."""
    return topics.find_compaction_losses(Archive(spark, data_dir).topic_records())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets that compaction or retention removed before they were consumed."""
    return topics.find_offset_gaps(Archive(spark, data_dir).topic_records())


def heartbeat_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connector stalls from gaps between heartbeats."""
    return topics.find_heartbeat_stalls(Archive(spark, data_dir).topic_records())


def silver_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the stock table, which has a composite key of warehouse and product."""
    return topics.stock_levels(Archive(spark, data_dir).topic_records())


def gold_sales_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a report of each product's units sold and stock on hand from two replicas."""
    report = SalesAndStock(spark, new_workspace_path(spark, "sales_and_stock"))
    report.start(
        Archive(spark, data_dir).topic_stream(DEFAULT_MIN_BATCHES)
    ).awaitTermination()
    return report.read()
