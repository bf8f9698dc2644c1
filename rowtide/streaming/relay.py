"""Streaming jobs that copy topic records to folders exactly once.

Both jobs log the offset and route of every record they process. The log is used to deduplicate
replayed records, however late they are replayed, and provides an audit trail for dropped records.
Each micro-batch reads only the daily log buckets that cover its records' enqueue times.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    left,
    length,
    lit,
    ltrim,
    map_filter,
    replace,
    struct,
    substr,
    to_json,
    trim,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions import json_values
from rowtide.functions.clock import (
    DAY_MS,
    to_epoch_seconds,
    format_iso_timestamp,
    epoch_ms_to_timestamp,
)
from rowtide.functions.columns import any_of
from rowtide.schemas import ENVELOPE, TOPIC_RECORD
from rowtide.session import cached
from rowtide.sources import topic
from rowtide.sources.landing import LandingZone
from rowtide.storage.buckets import spans
from rowtide.storage.files import Folder
from rowtide.storage.ledger import Ledger
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

# Keep JSON landing files to a few megabytes so they can be parsed without repartitioning.
RECORDS_PER_JSON_FILE = 10_000

_LOG_SCHEMA = (
    "topic string, partition_id bigint, log_offset bigint, enqueued_s bigint, route string, "
    "source_table string"
)
_DEDUP_KEY = (*topic.POSITION_COLUMNS, "enqueued_s")


def topic_log(spark: SparkSession, path: str, bucket_ms: int = DAY_MS) -> Ledger:
    """Return a job's log of processed topic records, with their position, route and source table."""
    return Ledger(
        spark, path, _LOG_SCHEMA, bucket_by=spans("enqueued_s", bucket_ms // 1000)
    )


def start_landing(
    records: DataFrame,
    zone: LandingZone,
    log: Ledger,
    source_table: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write all JSON object values, or only changes to ``source_table``, to the landing zone.

    Each record is enriched with its partition ID, enqueue time and processing time.
    """
    metadata_columns = {
        "EventProcessedUtcTime": format_iso_timestamp(
            epoch_ms_to_timestamp(unix_millis(current_timestamp()))
        ),
        "PartitionId": col("partition_id"),
        "EventEnqueuedUtcTime": format_iso_timestamp("enqueued_at"),
    }
    is_parquet = zone.file_format == "parquet"

    def write_to_landing_zone(batch_df: DataFrame, batch: Batch) -> None:
        if is_parquet:
            enriched_df = batch_df.select(
                "record.*", "partition_id", "enqueued_at"
            ).withColumns(metadata_columns)
            writer = enriched_df.drop("partition_id", "enqueued_at").write.format(
                "parquet"
            )
        else:
            lines_df = batch_df.select(_build_json_line(metadata_columns))
            writer = lines_df.write.format("text").option(
                "maxRecordsPerFile", RECORDS_PER_JSON_FILE
            )
        _write_batch_idempotently(Folder(log.spark, zone.folder), batch, writer.save)

    schema = ENVELOPE if is_parquet else topic.SOURCE_TABLE_SCHEMA
    included_tables = [source_table]
    excluded_routes = topic.NOT_INCLUDED_ROUTES
    if source_table is None:
        included_tables = [topic.ORDER_LINES_TABLE]
        excluded_routes = topic.NON_RECORD_ROUTES
    return _start_relay(
        records,
        schema,
        log,
        included_tables,
        excluded_routes,
        write_to_landing_zone,
        interval,
    )


def start_routing(
    records: DataFrame,
    included_tables: Sequence[str],
    folder: str,
    log: Ledger,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the records of each included source table to ``<folder>/<source table>``."""

    def write_by_table(changes_df: DataFrame, batch: Batch) -> None:
        for table in included_tables:
            writer = (
                changes_df.filter(col("source_table") == table)
                .select(TOPIC_RECORD.names)
                .write
            )
            _write_batch_idempotently(
                Folder(log.spark, f"{folder}/{table}"), batch, writer.parquet
            )

    return _start_relay(
        records,
        topic.SOURCE_TABLE_SCHEMA,
        log,
        included_tables,
        topic.NOT_INCLUDED_ROUTES,
        write_by_table,
        interval,
    )


def _start_relay(
    records: DataFrame,
    schema: StructType,
    log: Ledger,
    included_tables: Sequence[str],
    excluded_routes: Sequence[str],
    write: Callable[[DataFrame, Batch], None],
    interval: str | None,
) -> StreamingQuery:
    """Log every new record and pass it to ``write`` unless its route is in ``excluded_routes``."""
    route_count_exprs = {
        route: f"count_if(route = '{route}')" for route in excluded_routes
    }
    metric_exprs = {
        "read": "count(*)",
        "dropped": " + ".join(route_count_exprs.values()),
        **route_count_exprs,
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if log.current().includes(batch):
            return
        timestamped_df = batch_df.withColumn(
            "enqueued_s", to_epoch_seconds("enqueued_at")
        )
        new_df = log.unseen(
            timestamped_df, _DEDUP_KEY, near=("enqueued_s", "log_offset")
        )
        # Append to the log last, so a batch interrupted between the two writes is reprocessed.
        with cached(
            topic.assign_routes(topic.decoded(new_df, schema), included_tables)
        ) as routed_df:
            write(routed_df.filter(~col("route").isin(*excluded_routes)), batch)
            log.append(routed_df, batch, measures=metric_exprs)

    return runner.start(records, log.checkpoint("topic"), process_batch, interval)


def _write_batch_idempotently(
    folder: Folder, batch: Batch, save: Callable[[str], None]
) -> None:
    """Atomically publish a batch's files to its own subfolder, unless it already exists."""
    batch_dir = f"{batch.writer}-{batch.number:010d}"
    if not folder.exists(batch_dir):
        with folder.staging() as staging_dir:
            save(f"{folder.path}/{staging_dir}")
            folder.publish(staging_dir, batch_dir)


def _build_json_line(metadata_columns: dict[str, Column]) -> Column:
    """Add ``metadata_columns`` to the raw JSON value, preserving unknown and mistyped fields."""
    value = col("record_value")
    fields = json_values.fields_at(json_values.parse_object(value))
    json_without_metadata = to_json(
        map_filter(fields, lambda name, _: ~name.isin(*metadata_columns))
    )
    may_collide = any_of(value.contains(f'"{name}"') for name in metadata_columns)
    value = coalesce(when(may_collide, json_without_metadata), value)
    # Safe to replace: in valid JSON, raw line breaks and tabs occur only between tokens.
    for whitespace in "\r\n\t":
        value = replace(value, lit(whitespace), lit(" "))
    payload_fields = substr(trim(value), lit(2))
    metadata_json = to_json(
        struct(*(column.alias(name) for name, column in metadata_columns.items()))
    )
    separator = when(ltrim(payload_fields) == "}", "").otherwise(",")
    return concat(
        left(metadata_json, length(metadata_json) - 1), separator, payload_fields
    )
