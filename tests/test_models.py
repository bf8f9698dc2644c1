"""Evaluate the models on held-out data and on synthetic cases with known results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from rowtide.functions.clock import HOUR_MS
from rowtide.models import demand, volume
from rowtide.plans import learning
from rowtide.plans.common_sql import CHANGE_CTES, ORDER_DAY
from rowtide.schemas import ROW
from tests.support import (
    START_MS,
    change,
    envelopes,
    make_df,
    to_iso_timestamp,
    line,
    rows,
    run_sql,
    to_utc_datetime,
)

WITH_BOTH_DATA_DIRS = pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir"], indirect=True
)


def _load_sales(data_dir: str) -> pd.DataFrame:
    query = (
        f"SELECT *, ({ORDER_DAY})::TIMESTAMP AS day FROM source_dump WHERE quantity > 0"
    )
    return run_sql(data_dir, query).to_pandas()


def _k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 5, replace=False)
    ]
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


@WITH_BOTH_DATA_DIRS
def test_segmentation_cost_is_comparable_to_k_means_baseline(spark, data_dir):
    actual = (
        learning.customer_segments(spark, data_dir).toPandas().set_index("customerno")
    )
    sales = (
        _load_sales(data_dir)
        .dropna(subset=["customerno", "transactionno"])
        .query("price >= 0")
    )
    features = (
        sales.assign(spend=sales.price * sales.quantity)
        .groupby("customerno")
        .agg(
            orders=("transactionno", "nunique"),
            units=("quantity", "sum"),
            spend=("spend", "sum"),
        )
    )
    np.testing.assert_allclose(actual.sort_index()[features.columns], features)

    log_features = np.log1p(actual[features.columns])
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    centroids = points.groupby(actual.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(5))
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    cost = distances[np.arange(len(actual)), actual.segment].sum()
    assert cost <= 1.3 * min(
        _k_means_cost(points.to_numpy(), seed) for seed in range(10)
    )


@WITH_BOTH_DATA_DIRS
def test_recommendations_exclude_past_purchases_and_meet_popularity_baseline(
    spark, data_dir
):
    actual = (
        learning.product_recommendations(spark, data_dir).toPandas().sort_values("rank")
    )
    sales = _load_sales(data_dir).dropna(subset=["customerno", "productno", "day"])
    purchased = (
        sales.query("day < '2024-05-01'").groupby("customerno").productno.agg(set)
    )
    holdout = (
        sales.query("day >= '2024-05-01'").groupby("customerno").productno.agg(set)
    )
    bestsellers = (
        purchased.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    hits = baseline_hits = 0
    for customer, products in purchased.items():
        recommended = actual[actual.customerno == customer]
        baseline = [
            product for product in bestsellers.index if product not in products
        ][:10]
        assert list(recommended["rank"]) == list(range(1, len(baseline) + 1))
        assert (
            recommended.score.is_monotonic_decreasing
            and recommended.productno.is_unique
        )
        assert products.isdisjoint(recommended.productno)
        hits += len(holdout.get(customer, set()) & set(recommended.productno))
        baseline_hits += len(holdout.get(customer, set()) & set(baseline))
    assert hits >= baseline_hits


def test_forecast_error_does_not_exceed_naive_baseline(spark, larger_dir):
    result = learning.demand_forecast(spark, larger_dir).toPandas()
    sales = _load_sales(larger_dir).dropna(subset=["productno", "day"])
    recent_sales = sales.query("'2024-04-15' <= day < '2024-04-22'")
    last_week = recent_sales.groupby("productno").quantity.sum()
    products = set(sales.query("day < '2024-04-22'").productno)
    holdout = sales[sales.productno.isin(products)].query(
        "'2024-04-22' <= day < '2024-05-20'"
    )
    assert (
        len(result) == 4 * len(products)
        and result.actual_quantity.sum() == holdout.quantity.sum()
    )

    naive_error = (
        (result.productno.map(last_week).fillna(0) - result.actual_quantity).abs().sum()
    )
    assert (
        result.forecast_quantity - result.actual_quantity
    ).abs().sum() <= naive_error
    assert 0.5 <= result.forecast_quantity.sum() / result.actual_quantity.sum() <= 2


def test_steady_demand_forecast_ignores_future_and_invalid_lines(spark):
    steady = [line(n, date=f"3/{day}/2024") for n, day in enumerate((4, 11, 18))]
    invalid = [line(5, date="2/30/2024"), line(6, quantity=-9), line(7, productno=None)]
    future = [
        line(8, date="3/26/2024", quantity=1000),
        line(9, date="3/26/2024", productno=11),
    ]
    forecast_df = demand.forecast_demand(
        make_df(spark, steady + invalid + future, ROW), date(2024, 3, 25), 2
    )
    assert rows(forecast_df) == [
        (10, date(2024, 3, 25), 1000, pytest.approx(4)),
        (10, date(2024, 4, 1), 0, pytest.approx(4)),
    ]


@WITH_BOTH_DATA_DIRS
def test_deletion_model_has_correct_labels_and_meets_auc_threshold(spark, data_dir):
    actual = learning.line_deletion_model(spark, data_dir).toPandas().sort_values("id")
    label_sql = f"""
        WITH {CHANGE_CTES},
        inserts AS (SELECT id, min(source_ts_ms) AS at_ms FROM keyed WHERE op = 'c' GROUP BY id)
        SELECT id, EXISTS (
            FROM keyed WHERE op = 'd' AND id = inserts.id
                AND source_ts_ms - at_ms BETWEEN 0 AND 7 * 86400000
        ) AS deleted
        FROM inserts WHERE epoch_ms(at_ms)::DATE BETWEEN '2024-05-01' AND '2024-05-24' ORDER BY id
    """
    assert (
        actual[["id", "deleted"]].to_dict("records")
        == run_sql(data_dir, label_sql).to_pylist()
    )
    assert actual.probability.between(0, 1).all()

    positives = actual.deleted.sum()
    negatives = (~actual.deleted).sum()
    if min(positives, negatives) >= 30:
        rank_sum = actual.probability.rank()[actual.deleted].sum()
        assert (rank_sum - positives * (positives + 1) / 2) / (
            positives * negatives
        ) >= 0.57


def test_flags_only_injected_outages_and_spikes(spark):
    outage = range(100, 104)
    mass_delete = 200
    bulk_edit = 250
    records = []
    for hour in range(14 * 24):
        ops = "c" * (8 + hour % 3) + "u" * 4 + "d" * (hour % 2)
        ops += "d" * 60 * (hour == mass_delete) + "u" * 90 * (hour == bulk_edit)
        enqueued_at = to_iso_timestamp(
            START_MS + HOUR_MS * (outage.stop if hour in outage else hour) + 5000
        )
        records += [
            change(op, 1, 3600 * hour) | {"EventEnqueuedUtcTime": enqueued_at}
            for op in ops
        ]
    flagged_df = volume.flag_anomalous_hours(
        volume.hourly_volume(envelopes(spark, *records))
    )
    spikes = {
        outage.stop: "catch_up",
        mass_delete: "mass_delete",
        bulk_edit: "bulk_edit",
    }
    expected = [
        (outage.start, outage.stop, "outage"),
        *((h, h + 1, n) for h, n in spikes.items()),
    ]
    assert rows(
        flagged_df.dropna(subset="anomaly"), "hour_start", "period_end", "anomaly"
    ) == [
        (
            to_utc_datetime(START_MS + start * HOUR_MS),
            to_utc_datetime(START_MS + end * HOUR_MS),
            anomaly,
        )
        for start, end, anomaly in expected
    ]


@pytest.mark.parametrize("days", [100, 2_000_000])
def test_outage_of_any_length_is_flagged_as_one_row(spark, days):
    active_hours = [*range(21 * 24), (21 + days) * 24]
    enqueue_times = (
        to_iso_timestamp(START_MS + hour * HOUR_MS) for hour in active_hours
    )
    records = (
        {"op": "c", "EventEnqueuedUtcTime": enqueued_at}
        for enqueued_at in enqueue_times
    )
    periods = volume.flag_anomalous_hours(
        volume.hourly_volume(envelopes(spark, *records))
    ).collect()
    assert len(periods) == len(active_hours) + 1
    (outage,) = (row for row in periods if row.anomaly)
    assert (outage.anomaly, outage.expected_records) == ("outage", 24 * days)
    assert outage.hour_start == to_utc_datetime(START_MS + 21 * 24 * HOUR_MS)
    assert outage.period_end == to_utc_datetime(START_MS + active_hours[-1] * HOUR_MS)
