"""Spark session configuration and scratch space on the cluster's shared storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.storage.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CONF_LOCK = threading.RLock()

# These can only be set at session startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets successive streams and batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's Python call site costs thousands of JVM calls per micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_COMMON_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A micro-batch is often only a few megabytes, but should still use many cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Landing folders hold many small files. By default Spark reads only 32 per task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
}
# Datasets are small in local mode, so a hot key would never reach Spark's default skew thresholds.
_LOCAL_MODE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("rowtide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply the recommended settings that are not already set on a running session.

    These settings affect performance only, never results.
    """
    recommended = _COMMON_CONF | (_LOCAL_MODE_CONF if _is_local(spark) else {})
    for name, value in recommended.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a setting within a ``with`` block. Streams started inside keep the override."""
    with _CONF_LOCK:
        previous = spark.conf.get(name)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            spark.conf.set(name, previous)


def clone_session(spark: SparkSession, defaults: Mapping[str, object]) -> SparkSession:
    """Create a session with the settings of ``spark``, using ``defaults`` for any that are unset."""
    session = spark.newSession()
    for name, value in {**defaults, **spark.conf.getAll}.items():
        # Keys without the "spark." prefix are file system options, such as credentials.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, str(value))
    return session


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark``. Its scans keep the original session's settings."""
    view = f"rowtide_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode, where there are no remote executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/rowtide/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder to avoid recomputation after executor loss.

    This also gives Spark size statistics, so it broadcasts the result in a join only if it is small.
    """
    return _written(rows, new_workspace_path(rows.sparkSession, "step"))


@contextmanager
def scratch(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``truncate_lineage``, but clean up on exit so streams do not leak temporary files."""
    folder = Folder(
        rows.sparkSession, f"{get_shared_folder(rows.sparkSession)}/rowtide"
    )
    with folder.staging() as staging_dir:
        yield _written(rows, f"{folder.path}/{staging_dir}/rows")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
