"""Gold: the sales report, with the total quantity and value of each product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rowtide.functions import money
from rowtide.schemas import GOLD, WHOLE, build_commented_schema
from rowtide.storage.replica import Replica
from rowtide.storage.table import RESET_ALLOWED, Table
from rowtide.storage.versions import Batch, Version

STORAGE_SCHEMA = StructType(
    [*GOLD, *build_commented_schema(line_count=WHOLE, **money.RUNNING_TOTAL_FIELDS)]
)

_PROPERTIES = {
    RESET_ALLOWED: "false",
    "comment": "Total quantity and sales value per product, over the current order lines",
}
# Writer id under which each gold commit records the last processed silver version.
_SILVER = "silver"
_LINES_READ = "lines_read"


def _compute_deltas(signed_lines: DataFrame) -> DataFrame:
    """Compute each order line's delta to its product totals. A ``sign`` of -1 retracts the line."""
    sign = col("sign")
    return signed_lines.select(
        "productno",
        (sign * col("quantity")).alias("total_quantity_sold"),
        sign.cast("bigint").alias("line_count"),
        *money.running_total_deltas(sign),
        lit(1).alias(_LINES_READ),
    )


def _totals(deltas: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("line_count", *money.RUNNING_TOTAL_FIELDS, _LINES_READ)
    )
    totals = deltas.groupBy("productno").agg(
        money.checked_sum("total_quantity_sold").alias("total_quantity_sold"),
        *sum_exprs,
    )
    return totals.withColumns(
        {
            "total_sales_value": money.running_total_value(),
            "outsized_value": money.reset_overflow_residual(),
        }
    )


class SalesReport:
    """Materialized sales report over a silver replica. Each update overwrites the whole table."""

    def __init__(self, spark: SparkSession, path: str, silver: Replica, **layout):
        self.table = Table(
            spark,
            path,
            STORAGE_SCHEMA,
            sort_by="productno",
            properties=_PROPERTIES,
            **layout,
        )
        self._silver = silver

    def read(self, *extra_cols: str) -> DataFrame:
        """Return the three report columns plus any stored ``extra_cols``."""
        return self.table.read().select(*GOLD.names, *extra_cols)

    def refresh(self) -> Version:
        """Fully recompute the report from silver, unless it is already up to date."""
        silver_version = self._silver.table.current()
        base_version = self.table.current()
        signed_lines = self._silver.read(silver_version).withColumn("sign", lit(1))
        return self._replace(
            _compute_deltas(signed_lines), base_version, silver_version
        )

    def update(self) -> Version:
        """Incrementally update the totals with the silver changes since the last commit.

        Each commit records the silver version it processed, so no change is double-counted or
        missed after a restart. Falls back to a full refresh if there is no report yet.
        """
        silver_version = self._silver.table.current()
        base_version = self.table.current()
        if base_version.includes(Batch(_SILVER, silver_version.number)):
            self._silver.table.readers.note(
                self.table.folder.name, silver_version.number
            )
            return base_version
        if not base_version.parts:
            return self.refresh()
        changes = self._silver.changes_between(
            base_version.progress[_SILVER], silver_version
        )
        deltas = _compute_deltas(changes)
        stored_totals = self.table.read(base_version).withColumn(_LINES_READ, lit(0))
        return self._replace(
            deltas.union(stored_totals.select(deltas.columns)),
            base_version,
            silver_version,
        )

    def _replace(
        self, deltas: DataFrame, base_version: Version, silver_version: Version
    ) -> Version:
        readers = self._silver.table.readers
        reader_name = self.table.folder.name
        readers.note(reader_name, base_version.progress.get(_SILVER, 0))
        measures = {"read": f"zeroifnull(sum({_LINES_READ}))"}
        batch = Batch(_SILVER, silver_version.number)
        # Drop a product only when it has no order lines left, not when its totals net to zero.
        totals = _totals(deltas)
        has_lines = "line_count > 0"
        version = self.table.replace(
            totals, batch, base_version, measures=measures, keep=has_lines
        )
        readers.note(reader_name, silver_version.number)
        return version
