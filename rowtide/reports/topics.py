"""Decode, compact and audit stored topic records. Duplicate reads of a record are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    get_json_object,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions import json_values
from rowtide.functions.clock import DAY_MS, floor_to_multiple, epoch_ms_to_timestamp
from rowtide.functions.columns import all_of, all_not_null
from rowtide.layers import bronze, quality, silver
from rowtide.operators.changes import ChangeOrder, apply_changes, latest_changes
from rowtide.operators.ordered import lag_measure, with_window_measures
from rowtide.reports.reconciliation import find_replica_differences
from rowtide.schemas import (
    ENVELOPE,
    PRUNED_ENVELOPE,
    ROW_FIELDS,
    STOCK_ENVELOPE,
    prune_schema,
)
from rowtide.sources import topic

HEARTBEAT_INTERVAL_MS = 5000

_OFFSETS_PER_SLICE = 65_536
_PARTITION_COLUMNS = ("topic", "partition_id")
_CHANGE_FIELDS = ("op", "before", "after", "source.ts_ms")
_BROKER_ORDER = ChangeOrder((*_PARTITION_COLUMNS, "record_key"), ("log_offset",))
_STOCK_ORDER = ChangeOrder(
    ("warehouse", "productno"), ("source_ts_ms", "lsn"), "op = 'd'"
)


def _parse_topic_values(
    records: DataFrame, topic_name: str, schema: StructType
) -> DataFrame:
    """Deduplicate one topic's records, excluding tombstones, and parse them with ``schema``."""
    non_tombstones = records.filter(
        (col("topic") == topic_name) & all_not_null("record_value")
    )
    return topic.decoded(non_tombstones.distinct(), schema).select("*", "record.*")


def decode(records: DataFrame, topic_name: str = topic.ORDER_LINES_TOPIC) -> DataFrame:
    """Decode a topic's values into flat, typed changes. ``readable`` flags valid JSON objects."""
    schema = prune_schema(
        ENVELOPE,
        *_CHANGE_FIELDS,
        "ts_ms",
        "source.lsn",
        "source.txId",
        "source.snapshot",
    )
    return _parse_topic_values(records, topic_name, schema).select(
        "partition_id",
        "log_offset",
        "op",
        "ts_ms",
        col("source.ts_ms").alias("source_ts_ms"),
        "source.lsn",
        col("source.txId").alias("tx_id"),
        "source.snapshot",
        all_not_null("before").alias("has_before"),
        all_not_null("after").alias("has_after"),
        *(bronze.row_field(field) for field in ROW_FIELDS),
        all_not_null("record").alias("readable"),
    )


def dead_letters(
    records: DataFrame, topic_name: str = topic.ORDER_LINES_TOPIC
) -> DataFrame:
    """Return the messages that cannot be applied, each with its first matching failure reason."""
    # Type mismatches parse to null, so only the raw JSON can confirm that a field is missing.
    is_heartbeat = all_of(
        col(field).isNull() & get_json_object("record_value", f"$.{field}").isNull()
        for field in ("op", "source")
    )
    reason = (
        when(col("record").isNull(), "unreadable")
        .when(is_heartbeat, None)
        .when(quality.KNOWN_OP.fails(), "unknown_op")
        .when(col("source.ts_ms").isNull(), "no_time")
        .when(bronze.row_field("id").isNull(), "no_key")
    )
    classified = _parse_topic_values(
        records, topic_name, prune_schema(ENVELOPE, *_CHANGE_FIELDS)
    ).select(
        "partition_id",
        "log_offset",
        reason.alias("reason"),
        "record_key",
        "record_value",
    )
    return classified.filter(all_not_null("reason"))


def compact_topic(records: DataFrame) -> DataFrame:
    """Return the latest record per key and partition, with a count of ``superseded`` records."""
    # Compute the counts separately to keep superseded values out of the shuffle.
    superseded = (count_distinct("log_offset") - 1).alias("superseded")
    counts = (
        records.filter(all_not_null("record_key"))
        .groupBy(*_BROKER_ORDER.keys)
        .agg(superseded)
    )
    return _get_latest_per_key(records).join(counts, list(_BROKER_ORDER.keys))


def _get_latest_per_key(records: DataFrame) -> DataFrame:
    return latest_changes(records.filter(all_not_null("record_key")), _BROKER_ORDER)


def find_compaction_losses(
    records: DataFrame, topic_name: str = topic.ORDER_LINES_TOPIC
) -> DataFrame:
    """Find ids that would be incorrect in a replica rebuilt from the compacted topic.

    The broker keeps the highest-offset record for each key. If that record is out of order,
    invalid or malformed, the latest valid change is permanently lost.
    """

    def build_replica(df: DataFrame) -> DataFrame:
        return silver.current_rows(
            topic.decoded(df, PRUNED_ENVELOPE).select("record.*")
        )

    uncompacted = records.filter(col("topic") == topic_name)
    return find_replica_differences(
        build_replica(_get_latest_per_key(uncompacted)), build_replica(uncompacted)
    ).drop("source_valid")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each partition."""
    offsets = records.select(*topic.POSITION_COLUMNS, "enqueued_at").distinct()
    with_previous = with_window_measures(
        offsets,
        _PARTITION_COLUMNS,
        ["log_offset"],
        floor_to_multiple("log_offset", _OFFSETS_PER_SLICE),
        lower=lag_measure(struct("log_offset", "enqueued_at")),
    )
    missing_count = col("log_offset") - col("lower.log_offset") - 1
    return with_previous.filter(missing_count > 0).select(
        *_PARTITION_COLUMNS,
        (col("lower.log_offset") + 1).alias("first_missing"),
        (col("log_offset") - 1).alias("last_missing"),
        missing_count.alias("missing"),
        col("lower.enqueued_at").alias("enqueued_before"),
        col("enqueued_at").alias("enqueued_after"),
    )


def find_heartbeat_stalls(
    records: DataFrame,
    topic_name: str = topic.HEARTBEAT_TOPIC,
    interval_ms: int = HEARTBEAT_INTERVAL_MS,
) -> DataFrame:
    """Find gaps longer than twice ``interval_ms`` between the heartbeats of each partition."""
    heartbeat_ts = json_values.value_at(
        json_values.parse_object("record_value"), "$.ts_ms"
    )
    heartbeats = (
        json_values.with_parsed_column(
            records.filter(col("topic") == topic_name), "beat", heartbeat_ts
        )
        .filter(schema_of_variant("beat") == "BIGINT")
        .select("partition_id", col("beat").cast("bigint").alias("beat_ms"))
        .distinct()
    )
    day = floor_to_multiple("beat_ms", DAY_MS)
    with_previous = with_window_measures(
        heartbeats, ["partition_id"], ["beat_ms"], day, last_ms=lag_measure("beat_ms")
    )
    gap_ms = col("beat_ms") - col("last_ms")
    return with_previous.filter(gap_ms > 2 * interval_ms).select(
        "partition_id",
        epoch_ms_to_timestamp("last_ms").alias("last_beat"),
        epoch_ms_to_timestamp("beat_ms").alias("next_beat"),
        gap_ms.alias("gap_ms"),
        (floor(gap_ms / interval_ms) - 1).alias("missed_beats"),
    )


def stock_levels(records: DataFrame) -> DataFrame:
    """Build the replica of the stock table, keyed by warehouse and product."""
    schema = prune_schema(
        STOCK_ENVELOPE, *_CHANGE_FIELDS, "source.lsn", *topic.SOURCE_TABLE_FIELDS
    )
    stock = topic.decoded(
        topic.prefilter_by_table(records, topic.STOCK_LEVELS_TABLE), schema
    )
    stock = stock.filter(topic.source_table() == topic.STOCK_LEVELS_TABLE)
    rows = stock.select("record.*").select(
        *(bronze.row_field(name) for name in (*_STOCK_ORDER.keys, "on_hand")),
        "op",
        col("source.ts_ms").alias("source_ts_ms"),
        "source.lsn",
    )
    changes = rows.filter(
        ~quality.KNOWN_OP.fails() & all_not_null(*_STOCK_ORDER.keys, "source_ts_ms")
    )
    return apply_changes(changes, _STOCK_ORDER, except_columns=_STOCK_ORDER.sequence_by)
