"""Helpers for building small synthetic inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.clock import epoch_ms
from rowtide.operators.changes import ChangeOrder
from rowtide.schemas import ENVELOPE

TABLES = (
    "change_envelopes",
    "truncate_envelopes",
    "landing_files",
    "topic_records",
    "source_dump",
    "source_dump_prior",
)
START_MS = epoch_ms("2024-03-01")

# Minimal change log schema for testing the table-agnostic operators.
CHANGE_SCHEMA = "key bigint, tick bigint, op string, place string"
CHANGE_ORDER = ChangeOrder(("key",), ("tick",), delete_when="op = 'd'")


def to_utc_datetime(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def to_iso_timestamp(ms: int) -> str:
    return to_utc_datetime(ms).isoformat(timespec="microseconds") + "0Z"


def line(line_id: int | None, **overrides) -> dict:
    """Build a complete order line from default values and optional field overrides."""
    defaults = {
        "id": line_id,
        "transactionno": 500,
        "date": "3/1/2024",
        "productno": 10,
        "productname": "Tin Whistle",
        "price": 2.5,
        "quantity": 4,
        "customerno": 70,
        "country": "Atlantis",
    }
    return defaults | overrides


def change(
    op: str | None, line_id: int | None, offset_seconds: int, lsn: int = 1, **overrides
) -> dict:
    """Build a change record committed at an offset from ``START_MS``. Deletes carry only the id."""
    commit_ms = START_MS + 1000 * offset_seconds
    return {
        "op": op,
        "ts_ms": commit_ms + 5,
        "before": {"id": line_id} if op == "d" else None,
        "after": None if op == "d" else line(line_id, **overrides),
        "source": {
            "ts_ms": commit_ms,
            "lsn": lsn,
            "schema": "public",
            "table": "order_lines",
        },
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def envelopes(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, records, ENVELOPE)


def land(landing_dir: Path, filename: str, *records: dict) -> None:
    """Write records to a landing file in JSON Lines format."""
    path = landing_dir / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(record) + "\n" for record in records), encoding="utf-8"
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, collected), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def evaluate_column_function(
    spark: SparkSession,
    values: Iterable,
    data_type: str,
    column_fn: Callable[[str], Column],
) -> dict:
    """Apply a column function to each value and return a mapping of input to output."""
    df = make_df(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def random_changes(rng: Random, count: int) -> list[tuple]:
    """Generate changes with frequent ties and nulls, about a third of them on one hot key."""
    return [
        (
            0 if rng.random() < 0.33 else rng.randrange(80),
            rng.choice((None, *range(6))),
            rng.choice(("u", "u", "c", "d", None)),
            rng.choice((None, "", "north", "South", "süd")),
        )
        for _ in range(count)
    ]


def replay_changes(changes: list[tuple]) -> list[tuple]:
    """Apply the output of ``random_changes`` in sequence order and return the final rows."""
    latest_by_key = {}
    for row in sorted(
        changes, key=lambda c: _nulls_first_key((c[1], c[2] == "d", *c[2:]))
    ):
        latest_by_key[row[0]] = row
    return sorted(row for row in latest_by_key.values() if row[2] != "d")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, counting duplicates, in any row order."""
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        assert (
            got.type.id == wanted.type.id
        ), f"{got.name}: {got.type} is not {wanted.type}"
    found, wanted = (
        Counter(tuple(map(_to_comparable, row.values())) for row in table.to_pylist())
        for table in (actual, expected)
    )
    unexpected = list(found - wanted)
    missing = list(wanted - found)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


@contextmanager
def stopping_at(target: object, method: str) -> Iterator[None]:
    """Simulate a job crash by patching ``method`` to raise, and assert that the block fails there."""
    with (
        mock.patch.object(target, method, side_effect=OSError("stopped for the test")),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
