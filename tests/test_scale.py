"""Scalability tests: scan pruning, data reduction before shuffles, and hot key splitting."""

import contextlib
import io
import re
from collections import Counter
from collections.abc import Callable
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id, when

from rowtide.layers import silver, timeline
from rowtide.layers.warehouse import Warehouse
from rowtide.operators import joins, ordered
from rowtide.plans import feed, feed_sql, replica, replica_sql, sales
from rowtide.schemas import ROW
from rowtide.sources.archive import Archive
from rowtide.streaming.deliveries import DistinctChanges
from tests.support import (
    START_MS,
    assert_same_rows,
    change,
    envelopes,
    make_df,
    line,
    rows,
    run_sql,
)


def _explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _get_scan_stage_operators(action: Callable[[], object]) -> list[str]:
    """Run the action and return the operators in the silver scan stage of its last write."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        action()
    plan = _explain_plan(write_spy.call_args.args[0]._df)
    depth, operators = None, []
    for indent, node, details in reversed(
        re.findall(r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE)
    ):
        if depth is None and node == "FileScan" and "_merged_in" in details:
            depth, operators = len(indent), [node]
        elif depth and len(indent) < depth and operators[-1] != "Exchange":
            depth, operators = len(indent), [*operators, node]
    return operators


def test_apply_changes_reduces_rows_per_key_before_single_shuffle(spark, sample_dir):
    plan = _explain_plan(replica.silver_apply_changes(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_scan_pushes_down_filters_and_prunes_nested_fields(spark, sample_dir):
    plan = _explain_plan(replica.silver_as_of(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters:.*LessThanOrEqual\(source.ts_ms", plan)
    assert re.search(r"ReadSchema:.*source:struct<ts_ms:bigint,lsn:bigint>>", plan)


def test_top_products_by_country_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = _explain_plan(sales.gold_top_products_by_country(spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[country.*Partial", plan)


def test_gold_reads_only_columns_needed_for_aggregation(spark, tmp_path, odd_dir):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_log(Archive(spark, odd_dir).envelopes())
    plan = _explain_plan(
        warehouse.silver.read().select("productno", "price", "quantity"), "formatted"
    )
    assert (
        "ReadSchema: struct<productno:bigint,price:double,quantity:bigint,op:string>"
        in plan
    )
    assert "Exchange" not in plan


def test_tombstone_purge_does_not_sort_in_scan_stage(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_log(
        envelopes(spark, change("d", 1, 1), change("d", 2, 8), change("c", 3, 9))
    )
    operators = _get_scan_stage_operators(
        lambda: warehouse.silver.purge_tombstones(5000)
    )
    assert operators[-1] == "Exchange" and "Sort" not in operators
    assert rows(warehouse.silver.tombstones(), "id") == [(2,)]
    assert rows(warehouse.silver.read(), "id") == [(3,)]


def test_resync_does_not_sort_existing_rows_in_scan_stage(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_log(
        envelopes(spark, change("c", 1, 1), change("c", 2, 2), change("c", 3, 9))
    )
    export_df = make_df(spark, [line(2), line(4)], ROW)
    operators = _get_scan_stage_operators(
        lambda: silver.resync(warehouse.silver, export_df, START_MS + 5000)
    )
    assert operators[-1] == "Exchange" and "Sort" not in operators
    assert rows(warehouse.silver.read(), "id", "op") == [(2, "c"), (3, "c"), (4, "r")]


def test_lookup_join_splits_skewed_partition(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500)
    lines_df = session.range(40_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = joins.skew_lookup_join(lines_df, lines_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in _explain_plan(joined_df)


def test_late_record_does_not_scan_intervening_days(spark, tmp_path):
    def make_changes(*days: int):
        return silver.keyed_changes(
            envelopes(spark, *(change("u", 1, 86_400 * d) for d in days))
        )

    deduplicator = DistinctChanges(spark, str(tmp_path))
    deduplicator.table.append(make_changes(*range(21)))
    batch_df = make_changes(0, 20, 21)
    assert len(deduplicator.table.read().inputFiles()) == 21
    assert len(deduplicator.unseen(batch_df).inputFiles()) == 2
    assert rows(deduplicator.unseen(batch_df)) == rows(make_changes(21))


def test_salted_join_spreads_single_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    left, right = (
        session.range(200).selectExpr("1 AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = joins.salted_join(left, right, ["key"], rows_per_salt=5)
    joined_rows = joined_df.select(
        "a", "b", spark_partition_id().alias("task")
    ).collect()
    assert len({(a, b) for a, b, _ in joined_rows}) == len(joined_rows) == 200 * 200
    assert (
        max(Counter(task for _, _, task in joined_rows).values()) < len(joined_rows) / 3
    )


def test_ranking_spreads_tied_values_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    products_df = session.range(4000).selectExpr(
        "id + 1000000000000 AS id", "IF(id = 9, 5, 1) AS n"
    )
    order_by = [-col("n"), "id"]
    sizes_df = (
        ordered.assign_range_partitions(products_df, order_by).groupBy("range").count()
    )
    assert max(rows(sizes_df, "count")) < (1000,)
    ranked_df = ordered.with_global_measures(
        products_df, order_by, rank=ordered.running_sum(lit(1))
    )
    assert [rank for _, rank in rows(ranked_df, "id", "rank")] == [
        *range(2, 11),
        1,
        *range(11, 4001),
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (replica.silver_history, replica_sql.SILVER_HISTORY),
        (replica.column_change_audit, replica_sql.COLUMN_CHANGE_AUDIT),
        (feed.lifecycle_anomalies, feed_sql.LIFECYCLE_ANOMALIES),
        (feed.before_image_gaps, feed_sql.BEFORE_IMAGE_GAPS),
        (feed.out_of_order_report, feed_sql.OUT_OF_ORDER_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_hot_key_splitting_preserves_results(spark, odd_dir, job, statement):
    with mock.patch.object(timeline, "hot_keys", return_value=[1]):
        result_df = job(spark, odd_dir)
    assert_same_rows(result_df.toArrow(), run_sql(odd_dir, statement))
