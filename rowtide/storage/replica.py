"""A stored replica of a source table, kept up to date by merging batches of CDC changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from rowtide.functions.columns import align_to_schema
from rowtide.operators.changes import ChangeOrder, latest_changes
from rowtide.operators.expectations import QualityGate
from rowtide.operators.joins import skew_lookup_join
from rowtide.storage.buckets import SINGLE_BUCKET
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch, Commit, Part, Version

# The table version in which a stored change was merged.
MERGED_IN_COLUMN = "_merged_in"

_AGE_COLUMN = "_age"


class Replica:
    """Stores the latest change per key and exposes the keys whose latest change is not a delete.

    Deletes are retained as tombstones with their sequence, so an older change never overwrites or
    resurrects a row, however late it arrives.

    Rows are bucketed by an expression of their key. A merge rewrites only the buckets that its
    batch affects, regardless of size. Each key is therefore stored exactly once, a row that moves
    to another partition leaves no duplicate, and a read is a plain scan.

    ``stored_as`` overrides column types in the data files, for consumers that read them directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: ChangeOrder,
        bucket_by: str = SINGLE_BUCKET,
        stored_as: Mapping[str, DataType] | None = None,
        **layout,
    ):
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        storage_schema = StructType(
            [*_override_field_types(declared_schema, stored_as or {})]
        ).add(MERGED_IN_COLUMN, IntegerType())
        self.table = Table(
            spark,
            path,
            storage_schema,
            bucket_by=bucket_by,
            hidden_when=order.is_delete_sql,
            **layout,
        )
        self.order = order
        self._read_as = {
            name: declared_schema[name].dataType for name in stored_as or ()
        }

    def schema(self, version: Version | None = None) -> StructType:
        """Return the change schema, including any columns added by schema evolution."""
        storage_schema = (version or self.table.current()).schema()
        return StructType(
            [
                f
                for f in _override_field_types(storage_schema, self._read_as)
                if f.name != MERGED_IN_COLUMN
            ]
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Return the visible rows, which exclude tombstones."""
        return self._visible(self._state(version or self.table.current()))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return the visible rows of the buckets that the rows of ``df`` fall in."""
        version = self.table.current()
        return self._visible(self._state(version, self.table.parts_near(df, version)))

    def tombstones(self, version: Version | None = None) -> DataFrame:
        """Return the tombstones retained for deleted keys."""
        state_df = self._state(version or self.table.current())
        return state_df.filter(self.order.is_delete()).drop(MERGED_IN_COLUMN)

    def merge(
        self,
        changes_df: DataFrame,
        batch: Batch | None = None,
        gate: QualityGate | None = None,
        truncate_when: str = "false",
    ) -> Version:
        """Merge changes in a single commit. Replaying a merged batch is a no-op.

        The commit counts the upserted and deleted keys, and the rows dropped by ``gate``. When a
        gate is given, a row matching ``truncate_when`` is treated as a truncate event: it
        invalidates all changes up to its own sequence, whenever they arrive.
        """
        base = self.table.current()
        if base.includes(batch):
            return base
        if gate is None:
            affected_parts = self.table.parts_near(changes_df, base)
            return self._rewrite(
                Commit("merge", base, affected_parts, batch), changes_df
            )

        not_truncate_sql = f"({truncate_when}) IS NOT TRUE"
        buckets, truncate_position, counts = self._inspect(
            changes_df, base, gate, not_truncate_sql
        )
        affected_parts = base.parts_of(buckets)
        version_updates = {}
        if truncate_position and _nulls_first_key(truncate_position) > _nulls_first_key(
            base.void_through or []
        ):
            affected_parts = base.parts
            version_updates = {
                "void_through": truncate_position,
                "removed_in": base.number + 1,
            }
        commit = Commit("merge", base, affected_parts, batch, counts, version_updates)
        return self._rewrite(commit, gate.keep(changes_df.filter(not_truncate_sql)))

    def restate(
        self, keys_df: DataFrame, changes_df: DataFrame, operation: str
    ) -> Version:
        """Replace all state for the given keys, including tombstones, with their latest changes.

        The commit's ``removed`` count is the number of visible rows dropped before ``changes_df``
        is applied.
        """
        base = self.table.current()
        key_columns = list(self.order.keys)
        affected_parts = self.table.parts_near(keys_df, base)
        existing_df = self._state(base, affected_parts)
        counts = {
            "removed": self._visible(
                skew_lookup_join(existing_df, keys_df, key_columns, "left_semi")
            ).count()
        }
        commit = Commit(
            operation,
            base,
            affected_parts,
            None,
            counts,
            {"removed_in": base.number + 1},
        )
        return self._rewrite(
            commit,
            changes_df,
            skew_lookup_join(existing_df, keys_df, key_columns, "left_anti"),
        )

    def changes_between(self, since_version: int, version: Version) -> DataFrame:
        """Return the changes to visible rows after ``since_version``, for updating derived tables.

        Added rows have ``sign`` 1 and removed rows -1. Only the rewritten buckets are read.
        """
        old_version = self.table.version(since_version)
        key_columns = list(self.order.keys)
        unchanged_parts = set(old_version.parts) & set(version.parts)
        old_df, new_df = (
            self._state(
                snapshot,
                [part for part in snapshot.parts if part not in unchanged_parts],
            )
            for snapshot in (old_version, version)
        )
        added_df = new_df.filter(col(MERGED_IN_COLUMN) > since_version)
        if version.removed_in > since_version:
            removed_df = old_df.join(
                new_df.filter(col(MERGED_IN_COLUMN) <= since_version),
                key_columns,
                "left_anti",
            )
        else:
            removed_df = old_df.join(added_df, key_columns, "left_semi")
        removed_df = align_to_schema(removed_df, new_df.schema)
        added_df, removed_df = (self._visible(df) for df in (added_df, removed_df))
        return added_df.withColumn("sign", lit(1)).union(
            removed_df.withColumn("sign", lit(-1))
        )

    def purge_tombstones(self, retention: int) -> Version:
        """Remove tombstones that are more than ``retention`` older than the latest change.

        ``retention`` is in the unit of the first sequence column. A change that arrives later than
        that can resurrect a purged key, so set it well above the maximum observed delay.
        """
        base = self.table.current()
        state_df = self._state(base)
        sequence_col = col(self.order.sequence_by[0])
        is_expired = self.order.is_delete() & (
            sequence_col < state_df.agg(F.max(sequence_col)).scalar() - retention
        )
        return self.table.replace(
            state_df.filter(is_expired.eqNullSafe(False)), base=base
        )

    def _inspect(
        self, df: DataFrame, base: Version, gate: QualityGate, not_truncate_sql: str
    ) -> tuple[set[int], list, dict[str, int]]:
        """Compute a batch's affected buckets, latest truncate position and counts in one pass."""
        measures = gate.measures(among=not_truncate_sql)
        cast_columns = {
            name: col(name).cast(data_type) for name, data_type in self._read_as.items()
        }
        buckets, truncate_position, counts = (
            df.withColumns(cast_columns)
            .agg(
                collect_set(when(gate.passes(), expr(base.bucket_by))),
                F.max(when(~expr(not_truncate_sql), struct(*self.order.sequence_by))),
                expr(f"array({', '.join(measures.values())})"),
            )
            .first()
        )
        return set(buckets), list(truncate_position or ()), dict(zip(measures, counts))

    def _rewrite(
        self,
        commit: Commit,
        changes_df: DataFrame,
        existing_df: DataFrame | None = None,
    ) -> Version:
        """Replace the commit's parts with the latest incoming or existing change per key."""
        base = commit.base
        existing_df = (
            self._state(base, commit.replaced) if existing_df is None else existing_df
        )
        schema = self.schema(base)
        df = align_to_schema(changes_df, schema).withColumn(
            MERGED_IN_COLUMN, lit(base.number + 1)
        )
        if commit.replaced:
            # Deduplicate only the incoming batch before the shuffle. Existing keys are already
            # unique, and deduplicating them there would make each task sort every row it scans.
            df = latest_changes(df, self.order).unionByName(existing_df)
            df = df.repartition(*self.order.keys)
        if truncate_position := commit.sets.get("void_through", base.void_through):
            df = df.filter(self._is_after(truncate_position, schema))
        is_new_sql = f"{MERGED_IN_COLUMN} > {base.number}"
        is_delete_sql = self.order.is_delete_sql
        measures = {
            "upserted": f"count_if({is_new_sql} AND NOT {is_delete_sql})",
            "deleted": f"count_if({is_new_sql} AND {is_delete_sql})",
        }
        return self.table.commit(commit, self._reduce(df), measures)

    def _is_after(self, position: list, schema: StructType) -> Column:
        sequence_columns = self.order.sequence_by
        lower_bound = (
            lit(value).cast(schema[name].dataType).alias(name)
            for name, value in zip(sequence_columns, position)
        )
        return struct(*sequence_columns) > struct(*lower_bound)

    def _state(
        self, version: Version, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Return the stored change for each key, including tombstones."""
        return align_to_schema(
            self.table.read(version, parts), self.schema(version), MERGED_IN_COLUMN
        )

    def _visible(self, state_df: DataFrame) -> DataFrame:
        return state_df.filter(~self.order.is_delete()).drop(MERGED_IN_COLUMN)

    def _reduce(self, df: DataFrame) -> DataFrame:
        # On a tie, keep the change merged first so that a redelivery does not count as new.
        with_age_df = df.select(
            *df.columns[:-1],
            (-col(MERGED_IN_COLUMN)).alias(_AGE_COLUMN),
            MERGED_IN_COLUMN,
        )
        return latest_changes(with_age_df, self.order).drop(_AGE_COLUMN)


def _override_field_types(
    schema: StructType, types: Mapping[str, DataType]
) -> list[StructField]:
    return [
        StructField(f.name, types.get(f.name, f.dataType), True, f.metadata)
        for f in schema
    ]


def _nulls_first_key(position: list) -> list[tuple]:
    return [(value is not None, value) for value in position]
