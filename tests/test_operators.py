"""Compare the generic operators with brute-force implementations on small datasets."""

from collections import Counter
from itertools import accumulate, combinations, groupby
from random import Random
from unittest import mock

import pytest

from rowtide.functions.clock import floor_to_multiple
from rowtide.operators import components, ordered
from rowtide.operators.changes import (
    ChangeOrder,
    apply_changes,
    apply_partial_changes,
    latest_changes,
)
from rowtide.operators.cooccurrence import pair_counts
from rowtide.operators.diff import diff_tables
from rowtide.operators.expectations import QualityGate, Rule
from rowtide.operators.tally import ObservedMetrics
from tests.support import (
    CHANGE_ORDER,
    CHANGE_SCHEMA,
    make_df,
    random_changes,
    replay_changes,
    rows,
)


def test_latest_change_wins_regardless_of_arrival_order(spark):
    log = random_changes(Random(1), 300)
    changes_df = make_df(spark, log + log[:50], CHANGE_SCHEMA).repartition(5)
    assert rows(apply_changes(changes_df, CHANGE_ORDER)) == replay_changes(log)


def test_compacted_log_with_redelivered_changes_matches_full_replay(spark):
    log = random_changes(Random(2), 200)
    changes_df = make_df(spark, log, CHANGE_SCHEMA)
    compacted_df = latest_changes(changes_df, CHANGE_ORDER).union(
        make_df(spark, log[:80], CHANGE_SCHEMA)
    )
    assert rows(apply_changes(compacted_df, CHANGE_ORDER)) == replay_changes(log)


def test_keys_sequence_delete_condition_and_columns_are_configurable(spark):
    log = [(1, 1, 1, 5), (1, 1, 2, 0), (1, 2, 1, 7), (2, 1, 3, 0), (2, 1, 4, None)]
    df = make_df(spark, log, "shelf int, item int, tick int, stock int")
    order = ChangeOrder(("shelf", "item"), ("tick",), delete_when="stock = 0")
    assert rows(apply_changes(df, order, except_columns=["tick"])) == [
        (1, 2, 7),
        (2, 1, None),
    ]


def test_partial_changes_forward_fill_values_but_not_across_deletes(spark):
    log = [
        *((1, 1, "c", "north"), (1, 2, "u", None)),
        *((2, 1, "c", "north"), (2, 2, "d", "north"), (2, 3, "c", None)),
        *((3, 1, "c", "north"), (3, 1, "d", None)),
        *((4, None, "c", "north"), (4, 1, "u", "")),
    ]
    assert rows(
        apply_partial_changes(make_df(spark, log, CHANGE_SCHEMA), CHANGE_ORDER)
    ) == [
        (1, "u", "north", "place"),
        (2, "c", None, ""),
        (4, "u", "", ""),
    ]


def _measures() -> dict[str, ordered.WindowMeasure]:
    return {
        "before": ordered.lag_measure("value"),
        "after": ordered.lead_measure("value"),
        "so_far": ordered.running_sum("at"),
        "highest": ordered.running_max("value"),
    }


def _compute_expected_measures(points: list[tuple]) -> list[tuple]:
    expected = []
    for _, group in groupby(sorted(points, key=lambda p: p[:2]), key=lambda p: p[0]):
        keys, times, values = zip(*group)
        running_max = accumulate(
            values, lambda acc, x: max({acc, x} - {None}, default=None)
        )
        lag_and_lead = (None, *values), (*values[1:], None)
        expected += zip(
            keys, times, values, *lag_and_lead, accumulate(times), running_max
        )
    return expected


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = Random(3)
    keys = [1] * 60 + [2] * 30 + [3, 3, 4]
    times = rng.sample(range(-150, 150), len(keys))
    return [(key, ts, rng.choice((None, *range(9)))) for key, ts in zip(keys, times)]


def test_bucketed_window_measures_match_single_window(spark, points):
    df = make_df(spark, points, "key int, at int, value int")
    result_df = ordered.with_window_measures(
        df, ["key"], ["at"], floor_to_multiple("at", 20), **_measures()
    )
    assert rows(result_df) == _compute_expected_measures(points)


@pytest.mark.parametrize("min_rows, hot", [(100, []), (40, [1]), (0, [1, 2, 3, 4])])
def test_skew_aware_measures_are_independent_of_hot_keys(spark, points, min_rows, hot):
    df = make_df(spark, points, "key int, at int, value int")
    assert ordered.hot_keys(df, "key", min_rows) == hot
    result_df = ordered.with_skew_aware_measures(
        df.union(df),
        "key",
        hot,
        lambda duplicated_df: duplicated_df.distinct(),
        ["at"],
        floor_to_multiple("at", 20),
        **_measures(),
    )
    assert rows(result_df) == _compute_expected_measures(points)


def test_log_scale_bucket_is_monotonic(spark):
    values = [-1e18, -1e3, -1.0, -0.01, 0.0, 0.01, 1.0, 1.5, 1e3, 1e18]
    bucketed = rows(
        make_df(spark, zip(values), "v double").select(
            "v", ordered.log_scale_bucket("v")
        )
    )
    assert [bucket for _, bucket in bucketed] == sorted(
        {bucket for _, bucket in bucketed}
    )


@pytest.mark.parametrize("links_per_task", [1000, 50, 1])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    if links_per_task == 1:
        monkeypatch.setattr(components, "_local_stars", lambda links: links)
    chain = Random(4).sample(range(100, 170), 70)
    groups = [chain, list(range(1, 30)), [50, 51, 52]]
    edges = [
        *zip(chain, chain[1:]),
        *((29, n) for n in range(1, 29)),
        (50, 51),
        (51, 52),
        (52, 50),
    ]
    edges_df = make_df(
        spark, [*edges, *edges[:5], (90, 90), (91, None)], "a bigint, b bigint"
    )
    expected = sorted((node, min(group)) for group in groups for node in group)
    assert rows(components.connected_components(edges_df, "a", "b")) == expected


def test_small_multi_partition_graph_uses_distributed_contraction(spark):
    chain_df = spark.range(0, 40, numPartitions=4).selectExpr("id AS a", "id + 1 AS b")
    with mock.patch.object(
        components, "_large_star", wraps=components._large_star
    ) as spy:
        actual = rows(components.contract_to_stars(chain_df, "a", "b"))
    assert actual == [(node, 0) for node in range(1, 41)] and spy.called


@pytest.mark.parametrize("tile_items", [4, 256])
def test_pair_counts_are_exact_with_oversized_baskets(spark, tile_items):
    rng = Random(5)
    sizes = [30, 25, 25, 18, 12, *(rng.randint(1, 5) for _ in range(40))]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    expected_counts = Counter(
        pair for items in baskets for pair in combinations(items, 2)
    )
    counts_df = pair_counts(
        make_df(spark, basket_items, "basket int, item int"), 3, tile_items
    )
    assert rows(counts_df) == sorted(
        (*pair, n) for pair, n in expected_counts.items() if n >= 3
    )


def test_diff_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    schema = "id int, a string, b int"
    old_df = make_df(spark, [(1, None, 1), (2, None, 1), (3, "x", 1)], schema)
    new_df = make_df(spark, [(1, None, 1), (2, "", 2), (4, "x", 1)], schema)
    assert rows(diff_tables(old_df, new_df, ["id"]), "id", "op", "changed_fields") == [
        (1, None, None),
        (2, "u", "a,b"),
        (3, "d", None),
        (4, "c", None),
    ]


GATE = QualityGate(
    (Rule("named", "name IS NOT NULL"), Rule("priced", "price > 0", "kind = 'sale'"))
)
GOODS = [
    ("a", 1, "sale"),
    (None, None, "sale"),
    ("c", 0, "gift"),
    ("d", 0, None),
    ("e", 0, "sale"),
]
GOODS_SCHEMA = "name string, price int, kind string"


def test_quality_gate_splits_valid_and_quarantined_rows(spark):
    products_df = make_df(spark, GOODS, GOODS_SCHEMA)
    assert rows(GATE.keep(products_df), "name") == [("a",), ("c",), ("d",)]
    assert rows(GATE.quarantine(products_df), "name", "failed_rules") == [
        (None, "named,priced"),
        ("e", "priced"),
    ]
    assert rows(GATE.report(products_df)) == [("named", 5, 1), ("priced", 3, 2)]


@pytest.mark.parametrize("passing", [3, 0])
def test_quality_gate_metrics_are_observed_even_if_all_rows_are_dropped(spark, passing):
    products_df = make_df(
        spark, GOODS if passing else [GOODS[1], GOODS[4]], GOODS_SCHEMA
    )
    metrics = ObservedMetrics(products_df, GATE.measures())
    GATE.keep(metrics.rows).groupBy("kind").count().collect()
    assert metrics.result() == {
        "read": passing + 2,
        "dropped": 2,
        "named": 1,
        "priced": 2,
    }
