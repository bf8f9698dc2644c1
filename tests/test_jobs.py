"""Compare each job that has a reference SQL query against it, on sample and edge-case data."""

import importlib
import importlib.util
import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rowtide.cli import get_builtin_jobs
from rowtide.plans import common_sql, ingest, topics, topics_sql
from rowtide.plans.results import get_commit_metrics
from tests.support import assert_same_rows, run_sql

JOBS = get_builtin_jobs()


def _get_reference_sql(name: str) -> str | None:
    """Look up a job's reference SQL, if any, by uppercased name in its sibling ``_sql`` module."""
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' jobs concurrently, since each is too small to saturate a core."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if getattr(item, "function", None) is test_job_matches_its_statement
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(
            lambda job, data_dir: job(spark, data_dir).toArrow(),
            JOBS[name],
            request.getfixturevalue(folder),
        )
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_its_statement(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), _get_reference_sql(name))
    assert_same_rows(results[name, folder].result(), expected)


def test_topic_decode_counts_unparsable_values(spark, odd_dir, tmp_path):
    topics.topic_decode(spark, odd_dir, str(tmp_path))
    query = f"""
        WITH {common_sql.MESSAGES_CTE}
        SELECT count(record_value) - count(record) AS unparsable, count(record) AS written
        FROM messages WHERE topic = 'shopdb.public.order_lines'
    """
    assert [get_commit_metrics(spark, str(tmp_path))] == run_sql(
        odd_dir, query
    ).to_pylist()


def test_compaction_report_matches_files_on_disk(spark, odd_dir, tmp_path):
    report_df = ingest.bronze_file_compaction(spark, odd_dir, str(tmp_path))
    query = f"""
        WITH {common_sql.CHANGE_CTES}
        SELECT country, 3::BIGINT AS files_before, 1::BIGINT AS files_after,
            count(*) AS rows_before, count(*) AS rows_after, true AS rows_unchanged
        FROM records GROUP BY country
    """
    assert_same_rows(report_df.toArrow(), run_sql(odd_dir, query))
    assert len(list(tmp_path.rglob("*.parquet"))) == report_df.count()


def test_topic_to_landing_supports_parquet(spark, odd_dir):
    landing_df = topics.topic_to_landing(spark, odd_dir, file_format="parquet")
    assert_same_rows(
        landing_df.toArrow(), run_sql(odd_dir, topics_sql.TOPIC_TO_LANDING)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_replicas_keep_latest_message_per_key(request, spark, folder):
    def index_by_key(table) -> dict:
        rows = table.to_pylist()
        parsed_rows = [
            row | {"row_json": json.loads(row["row_json"] or "null")} for row in rows
        ]
        return {(row["source_table"], row["record_key"]): row for row in parsed_rows}

    data_dir = request.getfixturevalue(folder)
    actual = topics.multi_table_replicas(spark, data_dir).toArrow()
    expected = run_sql(data_dir, topics_sql.REPLICATED_MESSAGES)
    assert actual.num_rows == expected.num_rows > 0
    assert index_by_key(actual) == index_by_key(expected)
