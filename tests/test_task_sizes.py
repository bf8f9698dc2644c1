"""Tests that streams read many small files per task. All records are synthetic."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.layers import bronze
from rowtide.layers.warehouse import Warehouse
from rowtide.sources import landing
from rowtide.sources.landing import LandingZone
from rowtide.streaming import evolution, runner
from rowtide.streaming.medallion import Medallion, start_bronze
from tests.support import change, land, rows

FILE_COUNT = 70
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def untuned(spark) -> SparkSession:
    """Return a session without the recommended settings."""
    return spark.newSession()


@pytest.fixture
def most_tasks(spark, monkeypatch) -> Callable[[], int]:
    """Return a callable that reports the largest task count of any stage in the test's streams."""
    queries = []
    original_start = runner.start
    tracker = spark.sparkContext.statusTracker()

    def start_and_record(*args) -> StreamingQuery:
        queries.append(original_start(*args))
        return queries[-1]

    def get_max_task_count() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids = [
            job_id
            for query in queries
            for job_id in tracker.getJobIdsForGroup(query.runId)
        ]
        stage_ids = [
            stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    monkeypatch.setattr(runner, "start", start_and_record)
    return get_max_task_count


def _write_small_files(folder: Path, **fields) -> LandingZone:
    for n in range(FILE_COUNT):
        land(folder, f"{n}.json", change("c", n, n, **fields))
    return LandingZone(str(folder))


def _get_stage_metrics(spark: SparkSession, query: StreamingQuery) -> list:
    """Return Spark's metrics for each stage of a terminated streaming query."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return [
        context.statusStore().lastStageAttempt(s)
        for s in stage_ids
        if tracker.getStageInfo(s)
    ]


def test_pipeline_with_schema_evolution_avoids_one_task_per_file(
    untuned, most_tasks, tmp_path
):
    warehouse = Warehouse(untuned, str(tmp_path / "tables"))
    Medallion(
        _write_small_files(tmp_path / "zone", discount=0.5),
        warehouse,
        learn_schema=True,
    ).run()
    assert most_tasks() < FILE_COUNT / 2
    assert rows(warehouse.silver.read(), "id", "discount") == [
        (n, 0.5) for n in range(FILE_COUNT)
    ]


def test_schema_evolution_avoids_one_task_per_file(untuned, most_tasks, tmp_path):
    table = bronze.bronze_table(untuned, str(tmp_path / "bronze"))
    zone = _write_small_files(tmp_path / "zone", channel="web")
    evolution.start_learning(zone, table).awaitTermination()
    assert most_tasks() < FILE_COUNT / 2
    assert rows(table.read(), "channel") == [("web",)] * FILE_COUNT


def test_pipeline_avoids_one_task_per_landing_or_bronze_file(
    untuned, most_tasks, tmp_path
):
    warehouse = Warehouse(untuned, str(tmp_path / "tables"))
    zone = _write_small_files(tmp_path / "zone")
    country_updates = [
        change("u", 0, 1 + n, country=f"land {n}") for n in range(FILE_COUNT)
    ]
    land(tmp_path / "zone", "moves.json", *country_updates)
    Medallion(zone, warehouse).run()
    assert most_tasks() < FILE_COUNT / 2
    assert rows(warehouse.row_counts()) == [
        ("bronze", 2 * FILE_COUNT),
        ("gold", 1),
        ("silver", FILE_COUNT),
    ]


def test_ingestion_avoids_one_task_per_file_without_modifying_session(
    untuned, most_tasks, tmp_path
):
    original_conf = untuned.conf.getAll
    table = bronze.bronze_table(untuned, str(tmp_path / "bronze"))
    zone = _write_small_files(tmp_path / "zone")
    start_bronze(zone, table).awaitTermination()
    assert most_tasks() < FILE_COUNT / 2
    assert rows(table.read(), "path") == sorted(
        (f"{n}.json",) for n in range(FILE_COUNT)
    )
    assert zone.envelopes(untuned, stream=True).sparkSession is untuned
    assert untuned.conf.getAll == original_conf
    assert not untuned.catalog.listTables("global_temp")


def test_ingestion_respects_configured_listing_parallelism(
    untuned, most_tasks, tmp_path
):
    untuned.conf.set(LISTING_PARALLELISM_CONF, "50")
    table = bronze.bronze_table(untuned, str(tmp_path / "bronze"))
    start_bronze(_write_small_files(tmp_path / "zone"), table).awaitTermination()
    assert most_tasks() == 50


def test_schema_evolution_reads_parsed_batch_with_one_task_per_core(untuned, tmp_path):
    # Force one parsing task per file to simulate large files.
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    table = bronze.bronze_table(untuned, str(tmp_path / "bronze"))
    query = evolution.start_learning(
        _write_small_files(tmp_path / "zone", channel="web"), table
    )
    query.awaitTermination()
    assert (
        sum(
            stage.numCompleteTasks() >= FILE_COUNT
            for stage in _get_stage_metrics(untuned, query)
        )
        == 1
    )
    assert rows(table.read(), "id", "channel") == sorted(
        (str(n), "web") for n in range(FILE_COUNT)
    )


def test_pipeline_skips_landing_block_location_lookup_unless_configured(
    untuned, tmp_path
):
    zone = _write_small_files(tmp_path / "zone")
    untuned.conf.set(LISTING_PARALLELISM_CONF, "1")

    def measure_listing_bytes(root: Path) -> int:
        warehouse = Warehouse(untuned, str(root))
        queries = Medallion(zone, warehouse).start("1 second")
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
        assert rows(warehouse.bronze.read(), "path") == sorted(
            (f"{n}.json",) for n in range(FILE_COUNT)
        )
        return _get_stage_metrics(untuned, queries[0])[0].resultSize()

    bytes_without_locality = measure_listing_bytes(tmp_path / "unlocated")
    untuned.conf.set("spark.sql.sources.ignoreDataLocality", "false")
    assert (
        bytes_without_locality
        < measure_listing_bytes(tmp_path / "located") - 50 * FILE_COUNT
    )


@pytest.mark.parametrize(("chosen", "loads"), [(None, [10, 30, 30]), (50, [20, 50])])
def test_backlog_is_fully_ingested_in_bounded_batches(
    spark, monkeypatch, tmp_path, chosen, loads
):
    monkeypatch.setattr(landing, "FILES_PER_BATCH", 30, raising=False)
    table = bronze.bronze_table(spark, str(tmp_path / "bronze"))
    zone = LandingZone(
        _write_small_files(tmp_path / "zone").folder, files_per_batch=chosen
    )
    start_bronze(zone, table).awaitTermination()
    assert rows(table.history(), "counts.written") == list(zip(loads))
    assert rows(table.read(), "path") == sorted(
        (f"{n}.json",) for n in range(FILE_COUNT)
    )
