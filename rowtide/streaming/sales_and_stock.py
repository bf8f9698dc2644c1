"""Per-product sales and stock report, maintained incrementally from two replicated source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.money import checked_sum
from rowtide.layers import bronze, quality, silver
from rowtide.operators.changes import ChangeOrder
from rowtide.operators.expectations import QualityGate, Rule
from rowtide.schemas import ROW, WHOLE, build_envelope_schema, prune_schema
from rowtide.session import cached
from rowtide.sources import topic
from rowtide.storage.buckets import range_bucket_expr
from rowtide.storage.replica import Replica
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch, Commit
from rowtide.streaming import runner

_STOCK_FIELDS = ("warehouse", "on_hand")
_STOCK_KEY = ("warehouse", "productno")
_STOCK_CHANGE_ORDER = ChangeOrder(
    _STOCK_KEY, silver.ORDER.sequence_by, silver.ORDER.delete_when
)
_STOCK_CHANGE_SCHEMA = "warehouse bigint, productno bigint, on_hand bigint, op string, source_ts_ms bigint, lsn bigint"
_STOCK_KEY_RULES = (Rule(f"valid_{name}", f"{name} IS NOT NULL") for name in _STOCK_KEY)
_QUALITY_GATES = {
    topic.ORDER_LINES_TABLE: quality.VALID_CHANGE_GATE,
    topic.STOCK_LEVELS_TABLE: QualityGate(
        (*_STOCK_KEY_RULES, quality.KNOWN_OP, quality.HAS_TIME)
    ),
}
# Per-table deltas to the report's measures for an added (sign 1) or retracted (sign -1) row.
_MEASURE_EXPRS = {
    topic.ORDER_LINES_TABLE: {
        "line_count": "sign",
        "total_quantity_sold": "sign * quantity",
    },
    topic.STOCK_LEVELS_TABLE: {
        "warehouses": "sign",
        "on_hand": "sign * zeroifnull(on_hand)",
    },
}
_MEASURE_COLUMNS = [name for exprs in _MEASURE_EXPRS.values() for name in exprs]


class SalesAndStock:
    """Maintains the order line and stock level replicas and the report aggregated from them.

    The report is updated in a single commit after a batch has been merged into both replicas, so
    its sales and stock measures are always consistent as of the same batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.replicas = {
            topic.ORDER_LINES_TABLE: silver.silver_replica(
                spark, f"{root}/order_lines"
            ),
            topic.STOCK_LEVELS_TABLE: Replica(
                spark,
                f"{root}/stock_levels",
                _STOCK_CHANGE_SCHEMA,
                _STOCK_CHANGE_ORDER,
                range_bucket_expr("productno"),
            ),
        }
        report_schema = ", ".join(
            f"{name} bigint" for name in ("productno", *_MEASURE_COLUMNS)
        )
        self.table = Table(
            spark, f"{root}/sales_and_stock", report_schema, sort_by="productno"
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of topic records, parsing each once with both tables' combined schema."""
        row_schema = reduce(
            lambda schema, name: schema.add(name, WHOLE),
            _STOCK_FIELDS,
            StructType([*ROW]),
        )
        required_fields = (
            "op",
            "before",
            "after",
            "source.ts_ms",
            "source.lsn",
            *topic.SOURCE_TABLE_FIELDS,
        )
        decoded_df = topic.decoded(
            records, prune_schema(build_envelope_schema(row_schema), *required_fields)
        )
        envelopes_df = decoded_df.select(
            "record.*", topic.source_table().alias("source_table")
        )
        changes_df = bronze.flatten(
            envelopes_df, *map(bronze.row_field, _STOCK_FIELDS), "source_table"
        )
        return runner.start(
            changes_df, self.table.checkpoint("topics"), self._merge, interval
        )

    def read(self) -> DataFrame:
        """Return one row per product that has an order line or a stock level."""
        return self.table.read()

    def _merge(self, changes_df: DataFrame, batch: Batch) -> None:
        base_version = self.table.current()
        reader_name = self.table.folder.name
        combined_df = self.table.read(base_version)
        applied_versions = {}
        with cached(changes_df):
            for table_name, replica in self.replicas.items():
                previous_version = base_version.progress.get(table_name, 0)
                replica.table.readers.note(reader_name, previous_version)
                table_changes_df = changes_df.filter(col("source_table") == table_name)
                version = replica.merge(
                    table_changes_df, batch, _QUALITY_GATES[table_name]
                )
                delta_exprs = (
                    _MEASURE_EXPRS[table_name].get(measure, "0")
                    for measure in _MEASURE_COLUMNS
                )
                signed_changes_df = replica.changes_between(previous_version, version)
                combined_df = combined_df.union(
                    signed_changes_df.selectExpr("productno", *delta_exprs)
                )
                applied_versions[table_name] = version.number
        if applied_versions != base_version.progress:
            totals_df = combined_df.groupBy("productno").agg(
                *(checked_sum(name).alias(name) for name in _MEASURE_COLUMNS)
            )
            commit = Commit(
                "replace",
                base_version,
                base_version.parts,
                sets={"progress": applied_versions},
            )
            self.table.commit(
                commit, totals_df.filter("line_count > 0 OR warehouses > 0")
            )
