"""Storage helpers for job output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import StructType

from rowtide.layers.warehouse import Warehouse
from rowtide.operators.tally import MetricExpressions
from rowtide.session import new_workspace_path
from rowtide.storage.table import Table


def create_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Return the bronze, silver and gold tables under ``root``, by default a new workspace."""
    return Warehouse(spark, root or new_workspace_path(spark, "warehouse"))


def materialize_table(
    df: DataFrame,
    name: str,
    target: str | None = None,
    metrics: MetricExpressions | None = None,
    keep: str = "true",
    **table_options,
) -> DataFrame:
    """Write ``df`` as a table at ``target``, by default a new workspace, and read it back."""
    spark = df.sparkSession
    table = Table(
        spark, target or new_workspace_path(spark, name), df.schema, **table_options
    )
    return table.read(table.replace(df, measures=metrics, keep=keep))


def get_commit_metrics(spark: SparkSession, target: str) -> dict[str, int]:
    """Sum each metric, such as rows dropped per rule, over all commits of the target table."""
    counts = Table(spark, target, StructType()).history().select(explode("counts"))
    return dict(counts.groupBy("key").sum("value").orderBy("key").collect())
