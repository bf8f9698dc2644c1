"""Read the connector's Kafka topics and separate change events from other records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, unix_millis, when
from pyspark.sql.types import StructType

from rowtide.functions import json_values
from rowtide.functions.clock import epoch_ms_to_timestamp
from rowtide.schemas import ENVELOPE, prune_schema

# A record's unique key. A consumer may read the same offset more than once.
POSITION_COLUMNS = ("topic", "partition_id", "log_offset")

ORDER_LINES_TOPIC = "shopdb.public.order_lines"
HEARTBEAT_TOPIC = "heartbeat.shopdb"
ORDER_LINES_TABLE = "public.order_lines"
STOCK_LEVELS_TABLE = "public.stock_levels"
SIGNAL_TABLE = "public.capture_signals"

# Routes for values that are not JSON objects, and for everything but changes to included tables.
NON_RECORD_ROUTES = ("tombstone", "unreadable")
NOT_INCLUDED_ROUTES = (*NON_RECORD_ROUTES, "heartbeat", "signal", "excluded")

# The only fields needed for routing.
SOURCE_TABLE_FIELDS = ("source.schema", "source.table")
SOURCE_TABLE_SCHEMA = prune_schema(ENVELOPE, *SOURCE_TABLE_FIELDS)


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream topic records from a Kafka broker.

    ``options`` are passed to Spark's Kafka source, which must be on the classpath. They specify
    the bootstrap servers, the topics and any ``kafka.*`` security settings.
    """
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return from_kafka_rows(reader.options(**options).load())


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        epoch_ms_to_timestamp(unix_millis("timestamp")).alias("enqueued_at"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )


def decoded(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each value into a typed ``record`` column, null unless the value is one JSON object."""
    record = json_values.decode_object("record_value", schema)
    return json_values.with_parsed_column(records_df, "record", record)


def prefilter_by_table(records_df: DataFrame, table: str) -> DataFrame:
    """Filter out records that cannot come from the given ``schema.table``, without parsing them.

    A matching value must contain the table name, either literally or with escape sequences.
    """
    value = col("record_value")
    return records_df.filter(
        value.contains(table.rpartition(".")[2]) | value.contains("\\")
    )


def source_table() -> Column:
    """Return a decoded record's source as ``schema.table``, or null if either part is missing."""
    return concat("record.source.schema", lit("."), "record.source.table")


def assign_routes(
    records_df: DataFrame,
    included_tables: Sequence[str],
    signal_table: str = SIGNAL_TABLE,
) -> DataFrame:
    """Add the ``source_table`` and the first matching ``route`` to decoded records."""
    table = col("source_table")
    route = (
        when(col("record_value").isNull(), "tombstone")
        .when(col("record").isNull(), "unreadable")
        .when(table.isNull(), "heartbeat")
        .when(table == signal_table, "signal")
        .when(table.isin(*included_tables), "included")
        .otherwise("excluded")
    )
    return records_df.withColumn("source_table", source_table()).withColumn(
        "route", route
    )
