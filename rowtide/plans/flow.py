"""Jobs that run the medallion pipeline end to end, and publish and preview its tables."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, input_file_name, lit

from rowtide.layers import bronze, silver
from rowtide.layers.warehouse import LAYERS, Warehouse
from rowtide.operators.diff import diff_tables
from rowtide.plans.ingest import EVOLVED_FIELDS
from rowtide.plans.results import create_warehouse
from rowtide.schemas import PRUNED_ENVELOPE
from rowtide.session import truncate_lineage, new_workspace_path
from rowtide.sources.archive import DEFAULT_MIN_BATCHES, Archive
from rowtide.sources.landing import LandingZone
from rowtide.storage import catalog
from rowtide.storage.table import ResetRefusedError
from rowtide.streaming.evolution import get_evolved_field
from rowtide.streaming.medallion import Medallion, start_bronze

# Cutoff date at which the restart and refresh scenarios split the change feed.
RESTART_DAY = "2024-04-01"
PREVIEW_ROWS = 100


def _create_empty_flow(
    spark: SparkSession, topic: DataFrame | None = None, **options
) -> Medallion:
    zone = LandingZone(new_workspace_path(spark, "landing"), "parquet")
    return Medallion(zone, create_warehouse(spark), topic, **options)


def _split_by_arrival(archive: Archive, cutoff: str) -> tuple[DataFrame, DataFrame]:
    envelopes = archive.envelopes(PRUNED_ENVELOPE)
    before_cutoff = col("EventEnqueuedUtcTime") < cutoff
    return envelopes.filter(before_cutoff), envelopes.filter(~before_cutoff)


def _write_to_landing(envelopes: DataFrame, flow: Medallion) -> None:
    envelopes.write.mode("append").parquet(flow.zone.folder)


def medallion_continuous(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline until all JSON landing files are processed and return the gold report."""
    warehouse = create_warehouse(spark, root)
    Medallion(Archive(spark, data_dir).json_landing(), warehouse).run()
    return warehouse.gold.read()


def medallion_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the connector's topics through a landing zone to the gold report."""
    flow = _create_empty_flow(spark, Archive(spark, data_dir).topic_stream())
    flow.run()
    return flow.warehouse.gold.read()


def medallion_restart(
    spark: SparkSession, data_dir: str, cutoff: str = RESTART_DAY
) -> DataFrame:
    """Run up to the cutoff date, restart on the remaining data, and return gold after each run."""
    flow = _create_empty_flow(spark)
    reports = []
    for run, envelopes in enumerate(
        _split_by_arrival(Archive(spark, data_dir), cutoff), 1
    ):
        _write_to_landing(envelopes, flow)
        restarted_flow = Medallion(flow.zone, Warehouse(spark, flow.warehouse.root))
        restarted_flow.run()
        reports.append(
            restarted_flow.warehouse.gold.read().select(lit(run).alias("run"), "*")
        )
    return DataFrame.union(*reports)


def medallion_full_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = RESTART_DAY
) -> DataFrame:
    """Attempt a full refresh of each layer after new files land; gold is protected from resets."""
    first_batch, second_batch = _split_by_arrival(Archive(spark, data_dir), cutoff)
    flow = _create_empty_flow(spark)
    _write_to_landing(first_batch, flow)
    flow.run()
    counts_before = flow.warehouse.row_counts().withColumnRenamed("rows", "rows_before")
    _write_to_landing(second_batch, flow)
    protected_layers = []
    for layer in LAYERS:
        try:
            flow.full_refresh(layer)
        except ResetRefusedError:
            protected_layers.append(layer)
    counts_after = flow.warehouse.row_counts().withColumnRenamed("rows", "rows_after")
    is_rebuilt = (~col("layer").isin(protected_layers)).alias("rebuilt")
    return counts_before.join(counts_after, "layer").select(
        "layer", is_rebuilt, "rows_before", "rows_after"
    )


def medallion_run_log(
    spark: SparkSession, data_dir: str, cutoff: str = RESTART_DAY
) -> DataFrame:
    """Run the pipeline before and after the cutoff date and return each layer's commit history."""
    flow = _create_empty_flow(spark)
    for envelopes in _split_by_arrival(Archive(spark, data_dir), cutoff):
        _write_to_landing(envelopes, flow)
        flow.run()
    return flow.warehouse.run_log()


def medallion_inferred_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline with schema inference and return silver with three evolved columns."""
    warehouse = create_warehouse(spark, root)
    zone = Archive(spark, data_dir).json_landing(DEFAULT_MIN_BATCHES)
    Medallion(zone, warehouse, learn_schema=True).run()
    schema = warehouse.silver.schema()
    evolved_columns = (
        get_evolved_field(schema, name, data_type)
        for name, data_type in EVOLVED_FIELDS.items()
    )
    return silver.to_silver_schema(warehouse.silver.read(), *evolved_columns)


def medallion_live_catalog(
    spark: SparkSession, data_dir: str, cutoff: str = RESTART_DAY
) -> DataFrame:
    """Register the layers in the catalog once and query them by name after each of two runs."""
    flow = _create_empty_flow(spark, keep_cleaned=True)
    summaries = []
    table_names = flow.warehouse.publish(_generate_database_name())
    for run, envelopes in enumerate(
        _split_by_arrival(Archive(spark, data_dir), cutoff), 1
    ):
        _write_to_landing(envelopes, flow)
        flow.run()
        summary_df = reduce(
            DataFrame.union,
            (_summarize_by_country(spark, *entry) for entry in table_names.items()),
        )
        summaries.append(
            truncate_lineage(summary_df.select(lit(run).alias("run"), "*"))
        )
    return DataFrame.union(*summaries)


def _summarize_by_country(
    spark: SparkSession, layer: str, table_name: str
) -> DataFrame:
    df = catalog.read(spark, table_name)
    if layer == "gold":
        df = df.selectExpr("string(NULL) AS country", "total_quantity_sold AS quantity")
    return df.groupBy(lit(layer).alias("layer"), "country").agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        lit("country" in catalog.partition_columns(spark, table_name)).alias(
            "is_partitioned"
        ),
    )


def silver_truncate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline on a change feed with truncate events and return silver and gold."""
    zone = Archive(spark, data_dir).parquet_landing(
        DEFAULT_MIN_BATCHES, "truncate_envelopes"
    )
    warehouse = create_warehouse(spark, root)
    start_bronze(zone, warehouse.bronze).awaitTermination()
    # Limit the batch size so silver also loads incrementally, as it would in a live pipeline.
    file_count = warehouse.bronze.read().select(input_file_name()).distinct().count()
    files_per_batch = file_count // DEFAULT_MIN_BATCHES + 1
    Medallion(
        zone, warehouse, apply_truncates=True, bronze_files_per_batch=files_per_batch
    ).run()
    silver_df = silver.to_silver_schema(warehouse.silver.read()).select(
        lit("silver").alias("layer"), "*"
    )
    gold_df = warehouse.gold.read().withColumn("layer", lit("gold"))
    return silver_df.unionByName(gold_df, allowMissingColumns=True)


def _run_flow_to_completion(
    spark: SparkSession, data_dir: str, root: str | None
) -> Medallion:
    flow = Medallion(
        Archive(spark, data_dir).parquet_landing(), create_warehouse(spark, root)
    )
    flow.run()
    return flow


def medallion_load_rollback(
    spark: SparkSession,
    data_dir: str,
    load_date: str = "2024-04-04",
    root: str | None = None,
) -> DataFrame:
    """Roll back one day's load in all layers and return the resulting changes to silver."""
    flow = _run_flow_to_completion(spark, data_dir, root)
    before_df = silver.to_silver_schema(flow.warehouse.silver.read())
    flow.withdraw_load(load_date)
    after_df = silver.to_silver_schema(flow.warehouse.silver.read())
    diff_df = diff_tables(before_df, after_df, ["id"]).dropna(subset="op")
    action = expr(
        "CASE op WHEN 'd' THEN 'removed' WHEN 'c' THEN 'restored' ELSE 'reverted' END"
    )
    actions_df = diff_df.select(
        action.alias("action"), coalesce("new", "old").alias("row")
    )
    return actions_df.select("action", "row.*")


def medallion_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[int] = (40000,),
    root: str | None = None,
) -> DataFrame:
    """Erase customers and their order line history from all layers and count the remaining rows."""
    flow = _run_flow_to_completion(spark, data_dir, root)
    flow.erase_customers(customer_ids)
    warehouse = flow.warehouse
    layer_dfs = (
        warehouse.bronze.read().select("productno", lit(1).alias("bronze_rows")),
        warehouse.silver.read().select("productno", lit(1).alias("silver_rows")),
        warehouse.gold.read(),
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
    )
    return combined_df.groupBy("productno").agg(
        *(count(name).alias(name) for name in ("bronze_rows", "silver_rows")),
        *(
            F.max(name).alias(name)
            for name in ("total_quantity_sold", "total_sales_value")
        ),
    )


def _build_warehouse(spark: SparkSession, data_dir: str, *layers: str) -> Warehouse:
    """Build silver in one batch, plus bronze and gold if listed in ``layers``."""
    envelopes = Archive(spark, data_dir).envelopes()
    warehouse = create_warehouse(spark)
    if "bronze" in layers:
        bronze.load(warehouse.bronze, bronze.bronze_rows(envelopes))
    warehouse.merge_log(envelopes)
    if "gold" in layers:
        warehouse.gold.refresh()
    return warehouse


def _generate_database_name() -> str:
    return f"shop_{uuid.uuid4().hex}"


def _publish_and_read_layer(
    spark: SparkSession, data_dir: str, layer: str
) -> DataFrame:
    table_names = _build_warehouse(spark, data_dir, layer).publish(
        _generate_database_name(), [layer]
    )
    return catalog.read(spark, table_names[layer])


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three layers in the catalog and read back their columns, comments and tags."""
    return catalog.describe_tables(
        spark,
        _build_warehouse(spark, data_dir, *LAYERS).publish(_generate_database_name()),
    )


def silver_preview(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the published silver table, ordered by id."""
    silver_df = silver.to_silver_schema(
        _publish_and_read_layer(spark, data_dir, "silver")
    )
    return silver_df.orderBy(col("id").cast("bigint")).limit(limit)


def gold_preview(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the published gold report, ordered by product number."""
    return (
        _publish_and_read_layer(spark, data_dir, "gold")
        .orderBy("productno")
        .limit(limit)
    )
