"""Register stored tables in the Spark catalog and keep their entries in sync."""

import json
from collections.abc import Iterable, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rowtide.functions.columns import quoted
from rowtide.storage import labels
from rowtide.storage.table import Table
from rowtide.storage.versions import Part

COMMENT = "comment"

_PARTITIONS_PER_STATEMENT = 500
# The catalog's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FOLDER = "_no_files"
_HELPER_FIELDS = (
    StructField(
        "_is_empty",
        BooleanType(),
        metadata={
            COMMENT: "Whether the partition value is empty text, which shows as null"
        },
    ),
    StructField(
        "_part", LongType(), metadata={COMMENT: "The bucket or load that holds the row"}
    ),
)
_DESCRIPTION_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "column_name": pa.string(),
        "data_type": pa.string(),
        "is_partition": pa.bool_(),
        "quality": pa.string(),
        "comment": pa.string(),
    }
)

# The values of the partition column and the helper columns, as strings.
_PartitionKey = tuple[str, str, str]


def _quote_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_quote_literal(location)}"
    )


def register_table(table: Table, database: str, name: str, schema: StructType) -> str:
    """Register a table as an external table with the given schema and return its qualified name.

    The entry is updated on every commit through this ``Table`` object and on re-registration.
    Each update is atomic, and no folder is cleaned up while the entry references it. A table
    without ``partition_by`` must be written by full overwrite only.
    """
    entry = _CatalogEntry(table, database, name)
    entry.create(schema)
    entry.advance()
    table.listeners[entry.name] = entry.advance
    return entry.name


class _CatalogEntry:
    """An external catalog table whose location or partitions point to a stored table version."""

    def __init__(self, table: Table, database: str, name: str):
        self.name = quoted(database, name)
        self._table, self._spark = table, table.spark
        self._reader = f"catalog {database}.{name}"
        self._catalog = self._spark._jsparkSession.sessionState().catalog()
        parser = self._spark._jsparkSession.sessionState().sqlParser()
        self._identifier = parser.parseTableIdentifier(self.name)
        self._levels = [table.partition_by, *(helper.name for helper in _HELPER_FIELDS)]
        self._shown: set[Part] | None = None

    def create(self, schema: StructType) -> None:
        """Create the catalog table if it does not exist."""
        table, folder = self._table, self._table.folder
        table.readers.note(self._reader, 0)
        if self._spark.catalog.tableExists(self.name):
            if (
                _get_table_details(self._spark, self.name)["table_properties"].get(
                    "folder"
                )
                != folder.path
            ):
                raise ValueError(
                    f"{self.name} exists and is not the table at {folder.path}."
                )
            return
        folder.create(_EMPTY_FOLDER)
        properties = {**table.current().properties, "folder": folder.path}
        comment = properties.pop(COMMENT, "")
        property_defs = (
            f"{_quote_literal(name)} = {_quote_literal(value)}"
            for name, value in properties.items()
        )
        fields = [*schema, *_HELPER_FIELDS] if table.partition_by else schema
        column_defs = (
            f"{quoted(f.name)} {f.dataType.simpleString()} COMMENT {_quote_literal(f.metadata[COMMENT])}"
            for f in fields
        )
        partition_clause = ""
        if table.partition_by:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(map(quoted, self._levels))})"
            )
        self._spark.sql(f"""
            CREATE TABLE {self.name} ({", ".join(column_defs)}) USING parquet {partition_clause}
            LOCATION {self._location(_EMPTY_FOLDER)}
            COMMENT {_quote_literal(comment)} TBLPROPERTIES ({", ".join(property_defs)})
            """)

    def advance(self) -> None:
        """Point the entry at the table's latest version."""
        version = self._table.current()
        if self._table.partition_by:
            self._move_partitions(set(version.parts))
        else:
            (folder,) = [part.folder for part in version.parts] or [_EMPTY_FOLDER]
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {self._location(folder)}"
            )
        self._spark.catalog.refreshTable(self.name)
        self._table.readers.note(self._reader, version.number)

    def _partitions(self, parts: Iterable[Part]) -> dict[_PartitionKey, str]:
        """Map each partition key in the given parts to its folder."""
        partition_folders, folder = {}, self._table.folder
        for part in parts:
            for child in folder.matching(f"{part.folder}/{self._table.label_column}=*"):
                if (label := child.rpartition("=")[2]) == labels.HIDDEN_LABEL:
                    continue
                if labels.is_hashed_label(label):
                    partition_df = self._spark.read.parquet(f"{folder.path}/{child}")
                    value = partition_df.first()[self._table.partition_by]
                else:
                    value = labels.decode_label(label)
                partition_folders[
                    value or _NULL_PARTITION, json.dumps(value == ""), _number(part)
                ] = child
        return partition_folders

    def _move_partitions(self, parts: set[Part]) -> None:
        """Update all partition locations in a single catalog call, which has no SQL equivalent.

        New partitions are added beforehand and stale ones dropped afterwards, both while pointing
        at an empty folder, so readers see either the old version or the new one. After the first
        update, only added or removed parts are inspected.
        """
        changed_part_numbers = (
            None if self._shown is None else set(map(_number, parts ^ self._shown))
        )
        target_folders, self._shown = (
            self._partitions(parts - (self._shown or set())),
            None,
        )
        missing_keys = target_folders.keys() - self._listed(changed_part_numbers).keys()
        for keys in batched(missing_keys, _PARTITIONS_PER_STATEMENT):
            add_clauses = (
                f"{self._clause(key)} LOCATION {self._location(_EMPTY_FOLDER)}"
                for key in keys
            )
            self._spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        catalog_partitions = self._listed(changed_part_numbers)
        jvm = self._spark._jvm
        updated_partitions = []
        for key, partition in catalog_partitions.items():
            location = self._table.folder.java_uri(
                target_folders.get(key, _EMPTY_FOLDER)
            )
            if partition.location().getPath() != location.getPath():
                updated_partitions.append(
                    _copy_with_location(partition, jvm.scala.Some(location))
                )
        self._catalog.alterPartitions(
            self._identifier, jvm.PythonUtils.toSeq(updated_partitions)
        )
        for keys in batched(
            catalog_partitions.keys() - target_folders.keys(), _PARTITIONS_PER_STATEMENT
        ):
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(self._clause, keys))}"
            )
        self._shown = parts

    def _listed(self, part_numbers: set[str] | None) -> dict[_PartitionKey, object]:
        """Return the catalog's partitions by key, optionally filtered by bucket or load number."""
        jvm, partitions_by_key = self._spark._jvm, {}
        specs = (
            jvm.PythonUtils.toScalaMap({"_part": number})
            for number in part_numbers or ()
        )
        for spec in [None] if part_numbers is None else specs:
            partitions = self._catalog.listPartitions(
                self._identifier, jvm.scala.Option.apply(spec)
            )
            for partition in jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                partitions
            ):
                partitions_by_key[tuple(map(partition.spec().apply, self._levels))] = (
                    partition
                )
        return partitions_by_key

    def _clause(self, key: _PartitionKey) -> str:
        assignments = (
            f"{quoted(name)} = {_quote_literal(value)}"
            for name, value in zip(self._levels, key)
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _location(self, folder: str) -> str:
        return _quote_literal(f"{self._table.folder.path}/{folder}")


def _number(part: Part) -> str:
    return str(part.number if part.bucket is None else part.bucket)


def _copy_with_location(partition, location):
    """Return a copy of a catalog partition with a new location."""
    storage = partition.storage()
    format_args = (
        storage.inputFormat(),
        storage.outputFormat(),
        storage.serde(),
        storage.compressed(),
        storage.properties(),
    )
    metadata = (
        partition.parameters(),
        partition.createTime(),
        partition.lastAccessTime(),
    )
    return partition.copy(
        partition.spec(),
        storage.copy(location, *format_args),
        *metadata,
        partition.stats(),
    )


def _get_table_details(spark: SparkSession, name: str) -> dict:
    details_json = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
    return {"table_properties": {}, "partition_columns": []} | json.loads(details_json)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partition columns from the catalog."""
    return _get_table_details(spark, name)["partition_columns"]


def read(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table, restoring empty-string partition values and dropping helper columns."""
    df = spark.table(name)
    for column in partition_columns(spark, name)[:1]:
        df = df.withColumn(column, when(col("_is_empty"), "").otherwise(col(column)))
    return df.drop(*(helper.name for helper in _HELPER_FIELDS))


def describe_tables(
    spark: SparkSession, tables_by_layer: Mapping[str, str]
) -> DataFrame:
    """Return catalog metadata for the columns of each layer's table, excluding helper columns."""
    rows = []
    for layer, name in tables_by_layer.items():
        details = _get_table_details(spark, name)
        rows += [
            {
                "layer": layer,
                "column_name": column.name.lower(),
                "data_type": column.dataType.simpleString(),
                "is_partition": column.name in details["partition_columns"],
                "quality": details["table_properties"].get("quality"),
                "comment": column.metadata.get(COMMENT),
            }
            for column in spark.table(name).schema
            if column.name not in (helper.name for helper in _HELPER_FIELDS)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _DESCRIPTION_SCHEMA))
