"""Track records removed from bronze on request, so that later loads cannot re-ingest them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rowtide.functions.columns import any_of
from rowtide.operators.joins import skew_lookup_join
from rowtide.storage.table import Table
from rowtide.storage.versions import Commit

_LOADS = "withdrawn_loads"
_CUSTOMERS = "erased_customers"


def matches_load_prefixes(prefixes: Sequence[str]) -> Column:
    """Check whether a record's enqueue time starts with any of ``prefixes``."""
    enqueue_time = col("EventEnqueuedUtcTime")
    return any_of(enqueue_time.startswith(prefix) for prefix in prefixes).eqNullSafe(
        True
    )


def matches_customers(customer_ids: Sequence[int]) -> Column:
    """Check whether a row's ``customerno`` is in ``customer_ids``."""
    return col("customerno").cast("bigint").isin(*customer_ids).eqNullSafe(True)


class Exclusions:
    """Registry of withdrawn loads, erased customers and erased order lines for a bronze table."""

    def __init__(self, bronze: Table):
        self._bronze = bronze

    def withdraw(self, prefix: str) -> None:
        """Exclude records whose enqueue time starts with ``prefix``."""
        self._note(_LOADS, [prefix])

    def erase(self, customer_ids: Sequence[int], cutoffs_df: DataFrame) -> None:
        """Exclude the customers' records, and those of each order line ``id`` up to ``through_ms``."""
        self._lines().append(cutoffs_df)
        self._note(_CUSTOMERS, customer_ids)

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``excluded`` column to bronze rows."""
        metadata = self._bronze.current().notes
        is_excluded = matches_load_prefixes(metadata.get(_LOADS, ()))
        if _CUSTOMERS not in metadata:
            return df.withColumn("excluded", is_excluded)
        cutoffs_df = (
            self._lines()
            .read()
            .groupBy("id")
            .agg(F.max("through_ms").alias("_through_ms"))
        )
        is_erased = expr("(coalesce(source_ts_ms, _through_ms) <= _through_ms) IS TRUE")
        is_excluded |= matches_customers(metadata[_CUSTOMERS]) | is_erased
        return skew_lookup_join(df, cutoffs_df, "id", "left").select(
            *df.columns, is_excluded.alias("excluded")
        )

    def _lines(self) -> Table:
        path = f"{self._bronze.folder.path}/erased_lines"
        return Table(self._bronze.spark, path, "id string, through_ms bigint")

    def _note(self, key: str, values: Sequence) -> None:
        base_version = self._bronze.current()
        metadata = base_version.notes | {
            key: sorted({*base_version.notes.get(key, ()), *values})
        }
        if metadata != base_version.notes:
            self._bronze.commit(
                Commit("exclude", base_version, sets={"notes": metadata})
            )
