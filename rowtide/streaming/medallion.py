"""The medallion pipeline from landing files through bronze and silver to the gold report."""

import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.layers import bronze, corrections, quality, silver
from rowtide.layers.warehouse import LAYERS, Warehouse
from rowtide.operators.expectations import QualityGate
from rowtide.schemas import PRUNED_ENVELOPE
from rowtide.sources.landing import LandingZone
from rowtide.sources.topic import ORDER_LINES_TABLE
from rowtide.storage.ledger import Ledger
from rowtide.storage.replica import Replica
from rowtide.storage.table import Table, WriteConflictError
from rowtide.storage.versions import Batch
from rowtide.streaming import evolution, relay, runner
from rowtide.streaming.following import start_table_stream

MAINTENANCE_SECONDS = 300


def start_bronze(
    zone: LandingZone, table: Table, interval: str | None = None, **flattening
) -> StreamingQuery:
    """Append the records of every landing file to bronze, exactly once.

    Extra keyword arguments are passed to ``bronze.bronze_rows``.
    """
    envelopes = zone.envelopes(table.spark, stream=True, schema=PRUNED_ENVELOPE)
    stream_df = bronze.bronze_rows(envelopes, **flattening)

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        bronze.load(table, batch_df, batch)

    return runner.start(stream_df, table.checkpoint("landing"), load_batch, interval)


def start_cleaning(
    source: Table,
    cleaned: Table,
    interval: str | None = None,
    gate: QualityGate = quality.VALID_CHANGE_GATE,
) -> StreamingQuery:
    """Append bronze rows that pass the quality gate to ``cleaned``, counting rejects in each commit."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        cleaned.append(
            batch_df, batch, measures=gate.measures(), keep=gate.satisfied_sql
        )

    return start_table_stream(source, bronze.STORED, cleaned, append_batch, interval)


def start_silver(
    stream_df: DataFrame,
    replica: Replica,
    interval: str | None = None,
    then: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Merge a stream of flattened records into silver, and call ``then`` after each micro-batch.

    A batch completes only after ``then`` returns, so an interrupted batch calls it again on restart.
    """
    replica.table.create()

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        silver.merge(replica, batch_df, batch)
        if then:
            then()

    changes = stream_df.select(silver.CHANGE_SCHEMA.names)
    return runner.start(
        changes, replica.table.checkpoint("changes"), merge_batch, interval
    )


def topic_log(warehouse: Warehouse) -> Ledger:
    """Return the warehouse's log of consumed topic records and how each was routed."""
    return relay.topic_log(warehouse.spark, f"{warehouse.root}/topic_log")


@dataclass(frozen=True)
class Medallion:
    """The end-to-end pipeline. All progress is stored with the tables, so a new instance can resume."""

    zone: LandingZone
    warehouse: Warehouse
    # Optional topic stream whose ``source_table`` changes are first written to the landing zone.
    topic: DataFrame | None = None
    source_table: str = ORDER_LINES_TABLE
    # Read only each record's after image. This loses deletes, for parity with a system that does too.
    after_only: bool = False
    clock_zone: str = "UTC"
    # Catalog database in which the layers are registered and refreshed on every commit.
    database: str | None = None
    bronze_files_per_batch: int | None = None
    # Enable schema evolution: add a bronze and silver column for each new field in a JSON landing zone.
    learn_schema: bool = False
    # Apply ``source_table`` truncate events instead of dropping them, invalidating all earlier changes.
    apply_truncates: bool = False
    # Also store the bronze rows that pass the quality gate, in a table not registered in the catalog.
    # Once that table exists, every run keeps it up to date.
    keep_cleaned: bool = False

    def run(self) -> None:
        """Process all available input through every layer, then return."""
        self._prepare()
        self._drain([*self._loading_stages(), *self._refining_stages()])
        self.maintain()

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start all stages concurrently, each with the given trigger ``interval``."""
        self._prepare()
        self.warehouse.gold.update()
        return [
            start(interval)
            for start in (*self._loading_stages(), *self._refining_stages())
        ]

    def run_continuously(self, interval: str) -> None:
        """Run with periodic maintenance until any stage fails or is stopped, then stop the others."""
        queries = self.start(interval)
        next_maintenance = time.monotonic()
        try:
            while not any(query.awaitTermination(1) for query in queries):
                if time.monotonic() >= next_maintenance:
                    self.maintain()
                    next_maintenance = time.monotonic() + MAINTENANCE_SECONDS
        finally:
            for query in queries:
                query.stop()

    def maintain(self) -> None:
        """Compact and clean up small loads, and count hidden files. Safe to run during ingestion."""
        for table in (self.warehouse.bronze, self.warehouse.cleaned):
            # If another writer compacts the same loads first, there is nothing left to do.
            with suppress(WriteConflictError):
                table.compact(min_parts=bronze.MAX_SMALL_LOADS)
            table.clear()
        bronze.count_hidden_files(self.warehouse.bronze, self.zone)

    def full_refresh(self, *layers: str) -> None:
        """Discard the rows, tombstones and progress of the given layers and rebuild them.

        If any of them is protected (such as gold), ``ResetRefusedError`` is raised and none is
        modified. The other layers catch up on the next regular run. Stop the pipeline first.
        """
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}.")
        self.warehouse.create()
        for layer in layers:
            self.warehouse.tables[layer].check_resettable()
        if "bronze" in layers and self.warehouse.cleaned.current().parts:
            self.warehouse.cleaned.reset()
        for layer, start in (
            ("bronze", self._start_bronze),
            ("silver", self._start_silver),
        ):
            if layer in layers:
                self.warehouse.tables[layer].reset()
                start(None).awaitTermination()

    def withdraw_load(self, prefix: str) -> None:
        """Roll back the records whose enqueue time starts with ``prefix``. Stop the pipeline first."""
        self._prepare()
        self._drain(self._refining_stages())
        corrections.withdraw_load(self.warehouse, prefix, self._gate)

    def erase_customers(self, customers: Sequence[int]) -> list[str]:
        """Erase customer data using ``corrections.erase_customers``. Stop the pipeline first."""
        self._prepare()
        self._drain(self._refining_stages())
        return corrections.erase_customers(self.warehouse, customers)

    @property
    def _gate(self) -> QualityGate:
        return quality.silver_gate(self.after_only)

    def _prepare(self) -> None:
        self.warehouse.create()
        if self.database:
            self.warehouse.publish(self.database)

    def _drain(self, stages: list[Callable[[None], StreamingQuery]]) -> None:
        for start in stages:
            start(None).awaitTermination()
        self.warehouse.gold.update()

    def _loading_stages(self) -> list[Callable[[str | None], StreamingQuery]]:
        return [self._start_landing] * (self.topic is not None) + [self._start_bronze]

    def _refining_stages(self) -> list[Callable[[str | None], StreamingQuery]]:
        cleaning_enabled = (
            self.keep_cleaned or self.warehouse.cleaned.current().number > 0
        )
        return [self._start_cleaning] * cleaning_enabled + [self._start_silver_and_gold]

    def _start_landing(self, interval: str | None) -> StreamingQuery:
        return relay.start_landing(
            self.topic,
            self.zone,
            topic_log(self.warehouse),
            self.source_table,
            interval,
        )

    def _start_bronze(self, interval: str | None) -> StreamingQuery:
        start = evolution.start_learning if self.learn_schema else start_bronze
        flatten_options = {"after_only": self.after_only, "clock_zone": self.clock_zone}
        return start(self.zone, self.warehouse.bronze, interval, **flatten_options)

    def _start_cleaning(self, interval: str | None) -> StreamingQuery:
        return start_cleaning(
            self.warehouse.bronze, self.warehouse.cleaned, interval, self._gate
        )

    def _start_silver_and_gold(self, interval: str | None) -> StreamingQuery:
        return self._start_silver(interval, self.warehouse.gold.update)

    def _start_silver(
        self, interval: str | None, then: Callable[[], object] | None = None
    ) -> StreamingQuery:
        source = self.warehouse.bronze
        replica = self.warehouse.silver
        truncate_table = self.source_table if self.apply_truncates else None

        def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
            batch_df = evolution.with_evolved_columns(
                batch_df, evolution.propagate_schema(source, replica)
            )
            silver.merge(replica, batch_df, batch, self._gate, truncate_table)
            if then:
                then()

        required_cols = (*silver.CHANGE_SCHEMA.names, "source_table")
        schema = StructType(
            [*(bronze.STORED[name] for name in required_cols), evolution.EXTRA_FIELDS]
        )
        return start_table_stream(
            source,
            schema,
            replica.table,
            merge_batch,
            interval,
            self.bronze_files_per_batch,
        )
