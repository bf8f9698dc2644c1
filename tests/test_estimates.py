"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from rowtide.plans import estimates
from rowtide.plans.common_sql import CHANGE_CTES, iso_to_epoch_ms
from rowtide.reports.sketches import KEY_FIELDS
from tests.support import run_sql

pytestmark = pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir"], indirect=True
)


def _query_exact_results(data_dir: str, query: str) -> dict:
    """Run a query and return its rows keyed by the first column."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())
    return {key: values for key, *values in rows}


def test_approx_changed_rows_within_tolerance(spark, data_dir):
    exact = _query_exact_results(
        data_dir,
        f"""
        WITH {CHANGE_CTES}, days AS (SELECT id, epoch_ms(source_ts_ms)::DATE::VARCHAR AS day FROM keyed)
        SELECT period, count(*) AS records, count(DISTINCT id) AS ids
        FROM (SELECT id, unnest([day, left(day, 7), 'all']) AS period FROM days) GROUP BY period
        """,
    )
    for period, record_count, distinct_id_count in estimates.approx_changed_rows(
        spark, data_dir
    ).collect():
        assert [record_count, distinct_id_count] == pytest.approx(
            exact[period], rel=0.03, abs=1
        )
        assert record_count == exact.pop(period)[0]
    assert not exact


def test_approx_product_reach_within_tolerance(spark, data_dir):
    exact = _query_exact_results(
        data_dir,
        """
        SELECT productno, count(*) AS lines, count(DISTINCT customerno) AS customers,
            count(DISTINCT transactionno) AS orders
        FROM source_dump WHERE productno IS NOT NULL AND quantity > 0 GROUP BY productno
        """,
    )
    for product, line_count, *distinct_counts in estimates.approx_product_reach(
        spark, data_dir
    ).collect():
        assert distinct_counts == pytest.approx(exact[product][1:], rel=0.05, abs=2)
        assert line_count == exact.pop(product)[0]
    assert not exact


def test_approx_lag_quantiles_within_rank_error(spark, data_dir):
    exact = _query_exact_results(
        data_dir,
        f"""
        SELECT scope, list(lag ORDER BY lag) AS lags FROM (
            SELECT unnest([PartitionId::VARCHAR, 'all']) AS scope,
                {iso_to_epoch_ms("EventProcessedUtcTime")} - source.ts_ms AS lag
            FROM change_envelopes
        ) WHERE lag IS NOT NULL GROUP BY scope
        """,
    )
    quantiles_df = estimates.approx_lag_quantiles(spark, data_dir)
    for scope, record_count, max_lag, *approx_lags in quantiles_df.collect():
        (lags,) = exact.pop(scope)
        assert (record_count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), approx_lags, strict=True):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = record_count / 1000
            assert (
                min_rank <= max_rank
                and min_rank - tolerance - 1
                <= quantile * record_count
                <= max_rank + tolerance + 1
            )
    assert not exact


def test_approx_hot_keys_match_exact_counts(spark, data_dir):
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS field, {name}::VARCHAR AS value FROM records"
        for name in KEY_FIELDS
    )
    exact = run_sql(
        data_dir,
        f"""
        WITH {CHANGE_CTES}
        SELECT field, value, count(*) AS approx_records FROM ({unpivot_sql}) WHERE value IS NOT NULL
        GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM records)
        """,
    )
    actual = estimates.approx_hot_keys(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        tuple(row.values()) for row in exact.to_pylist()
    )
