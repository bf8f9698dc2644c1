"""Schemas for the source row, the CDC envelope, and the bronze, silver and gold layers."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()

COLUMN_COMMENTS = {
    "id": "Primary key of the order line at the source",
    "transactionno": "Number of the order that the line belongs to",
    "date": "Day of the order as the shop wrote it, normally month/day/year",
    "productno": "Number of the product",
    "productname": "Name of the product as it stood on the line",
    "price": "Price of one unit",
    "customerno": "Number of the customer; null for a guest",
    "quantity": "Units ordered; negative for a return",
    "country": "Country in which the customer lives",
    "op": "Kind of change: r snapshot read, c insert, u update, d delete",
    "operation_date": "When the source committed the change",
    "EventEnqueuedUtcTime": "When the change reached the topic, as ISO-8601 text",
    "source_ts_ms": "Commit time in epoch milliseconds; orders the changes of a row",
    "lsn": "Position in the source's log; orders changes with the same commit time",
    "path": "Landing file that the record came from, relative to the landing folder",
    "source_table": "The schema and table at the source that the record is about",
    "total_quantity_sold": "Units of the product on all current order lines, net of returns",
    "total_sales_value": "Price times quantity over the product's current order lines",
    "line_count": "Number of the product's current order lines",
    "exact_value": "The sales value as a decimal, so that corrections cancel exactly",
    "outsized_value": "The value of the lines that are too large for that decimal",
    "outsized_lines": "Number of those lines",
    "infinite_gains": "Number of lines whose value is infinite or not a number",
    "infinite_losses": "Number of lines whose value is minus infinity or not a number",
}


def _build_struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_commented_schema(**types: DataType) -> StructType:
    """Build a table schema with column comments in the field metadata."""
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": COLUMN_COMMENTS[name]})
            for name, data_type in types.items()
        ]
    )


ROW = _build_struct(
    id=WHOLE,
    transactionno=WHOLE,
    date=TEXT,
    productno=WHOLE,
    productname=TEXT,
    price=REAL,
    quantity=WHOLE,
    customerno=WHOLE,
    country=TEXT,
)
ROW_FIELDS = tuple(ROW.names)
VALUE_FIELDS = tuple(name for name in ROW_FIELDS if name != "id")

SOURCE = _build_struct(
    version=TEXT,
    connector=TEXT,
    name=TEXT,
    ts_ms=WHOLE,
    snapshot=TEXT,
    db=TEXT,
    schema=TEXT,
    table=TEXT,
    txId=WHOLE,
    lsn=WHOLE,
    xmin=WHOLE,
)


def build_envelope_schema(row_schema: StructType) -> StructType:
    """Build the schema of a landed CDC envelope for a source table with the given row schema."""
    return _build_struct(
        ts_ms=WHOLE,
        op=TEXT,
        before=row_schema,
        after=row_schema,
        source=SOURCE,
        transaction=TEXT,
        EventProcessedUtcTime=TEXT,
        PartitionId=WHOLE,
        EventEnqueuedUtcTime=TEXT,
    )


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Keep only the fields at ``paths`` (e.g. ``source.lsn``), making JSON parsing much cheaper."""
    fields = []
    for field in schema:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            fields.append(field)
        elif nested_paths:
            fields.append(
                StructField(field.name, prune_schema(field.dataType, *nested_paths))
            )
    return StructType(fields)


ENVELOPE = build_envelope_schema(ROW)
# Only the envelope fields that the layers use.
_PRUNED_SOURCE_FIELDS = ("source.ts_ms", "source.lsn", "source.schema", "source.table")
PRUNED_ENVELOPE = prune_schema(
    ENVELOPE, "op", "before", "after", *_PRUNED_SOURCE_FIELDS, "EventEnqueuedUtcTime"
)
STOCK_ENVELOPE = build_envelope_schema(
    _build_struct(warehouse=WHOLE, productno=WHOLE, on_hand=WHOLE)
)

# Maps the connector's operation codes to the names of their counts in reports.
OPERATIONS = {"r": "reads", "c": "inserts", "u": "updates", "d": "deletes"}

TOPIC_RECORD = _build_struct(
    topic=TEXT,
    partition_id=WHOLE,
    log_offset=WHOLE,
    enqueued_at=TimestampNTZType(),
    record_key=TEXT,
    record_value=TEXT,
)

SILVER = build_commented_schema(
    id=TEXT,
    transactionno=WHOLE,
    date=TEXT,
    productno=WHOLE,
    productname=TEXT,
    price=REAL,
    customerno=TEXT,
    quantity=WHOLE,
    country=TEXT,
    op=TEXT,
)
BRONZE = StructType(
    [
        *SILVER,
        *build_commented_schema(
            operation_date=TimestampType(), EventEnqueuedUtcTime=TEXT
        ),
    ]
)
GOLD = build_commented_schema(
    productno=WHOLE, total_quantity_sold=WHOLE, total_sales_value=REAL
)
