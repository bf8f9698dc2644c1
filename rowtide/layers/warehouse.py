"""Storage locations and catalog names for the bronze, silver and gold layers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_filter, to_json

from rowtide.functions.clock import DAY_MS, epoch_ms_to_timestamp
from rowtide.layers import bronze, quality, silver
from rowtide.layers.gold import SalesReport
from rowtide.schemas import BRONZE, GOLD, SILVER
from rowtide.storage import catalog
from rowtide.storage.buckets import KEYS_PER_BUCKET
from rowtide.storage.table import Table

LAYERS = ("bronze", "silver", "gold")

_LAYER_SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
_LOGGED_COUNTS = ("read", "dropped", "upserted", "deleted", "removed", "written")


@dataclass(frozen=True)
class TableNames:
    """Table name for each layer, used for both its directory and its catalog entry."""

    bronze: str = "order_line_changes"
    silver: str = "order_lines"
    gold: str = "product_sales"


class Warehouse:
    """The bronze, silver and gold tables under one root directory.

    ``bucket_width`` is the number of consecutive ids that silver rewrites together.
    ``retention_ms`` is how long a superseded version remains readable by queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: TableNames = TableNames(),
        bucket_width: int = KEYS_PER_BUCKET,
        retention_ms: int = DAY_MS,
    ):
        self.spark = spark
        self.root = root
        self.names = names
        table_options = {"retention_ms": retention_ms}
        self.bronze = bronze.bronze_table(
            spark, f"{root}/{names.bronze}", **table_options
        )
        self.cleaned = bronze.cleaned_table(
            spark, f"{root}/{names.bronze}_cleaned", **table_options
        )
        self.silver = silver.silver_replica(
            spark, f"{root}/{names.silver}", bucket_width, **table_options
        )
        self.gold = SalesReport(
            spark, f"{root}/{names.gold}", self.silver, **table_options
        )
        self.tables = dict(
            zip(LAYERS, (self.bronze, self.silver.table, self.gold.table))
        )

    def create(self) -> None:
        """Create any missing tables as empty tables with their properties set."""
        for table in self.tables.values():
            table.create()

    def merge_log(self, envelopes: DataFrame, after_only: bool = False) -> None:
        """Merge a full change log directly into silver as a single batch."""
        changes = bronze.flatten(envelopes, after_only=after_only)
        silver.merge(self.silver, changes, gate=quality.silver_gate(after_only))

    def publish(self, database: str, layers: Sequence[str] = LAYERS) -> dict[str, str]:
        """Register the layers in the catalog in place and return their qualified table names.

        The catalog entries stay in sync with every later commit made through this instance.
        """
        catalog.create_database(self.spark, database, f"{self.root}/_catalog")
        return {
            layer: catalog.register_table(
                self.tables[layer],
                database,
                getattr(self.names, layer),
                _LAYER_SCHEMAS[layer],
            )
            for layer in layers
        }

    def row_counts(self) -> DataFrame:
        """Return the current number of visible ``rows`` in each ``layer``."""
        layer_dfs = (self.bronze.read(), self.silver.read(), self.gold.read())
        counts = (
            df.agg(lit(layer).alias("layer"), F.count("*").alias("rows"))
            for layer, df in zip(LAYERS, layer_dfs)
        )
        return reduce(DataFrame.union, counts)

    def run_log(self, **other_stages: Table) -> DataFrame:
        """Return one row per commit in each layer, with rows read, dropped and changed, and duration.

        ``dropped_for`` breaks down the dropped rows by failed rule or error. Counts that do not
        apply to a layer are null.
        """
        tables = self.tables | other_stages
        histories = (
            table.history().withColumn("layer", lit(layer))
            for layer, table in tables.items()
        )
        drop_reasons = map_filter(
            "counts", lambda name, count: ~name.isin(*_LOGGED_COUNTS) & (count > 0)
        )
        return reduce(DataFrame.unionByName, histories).select(
            "layer",
            col("number").alias("version"),
            "operation",
            col("batch").alias("batch_id"),
            *(col("counts")[name].alias(f"rows_{name}") for name in _LOGGED_COUNTS),
            to_json(drop_reasons).alias("dropped_for"),
            epoch_ms_to_timestamp("started_ms").alias("started_at"),
            (col("committed_ms") - col("started_ms")).alias("duration_ms"),
        )
