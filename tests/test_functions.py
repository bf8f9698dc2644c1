"""Tests for the timestamp, money and JSON column functions. Malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import parse_json
from pyspark.sql.types import StructType

from rowtide.functions import clock, json_values, money
from rowtide.schemas import ENVELOPE, REAL, TEXT, WHOLE, prune_schema
from tests.support import evaluate_column_function, make_df, rows

INNER_SCHEMA = StructType().add("n", WHOLE)
RECORD_SCHEMA = (
    StructType()
    .add("n", WHOLE)
    .add("x", REAL)
    .add("s", TEXT)
    .add("inner", INNER_SCHEMA)
)


def test_iso_timestamps_are_parsed_as_utc_and_truncated_to_milliseconds(spark):
    noon_ms = clock.epoch_ms("2024-03-10 12:00")
    expected = {
        "2024-03-10T12:00:00.1239999Z": noon_ms + 123,
        "2024-03-10T12:00:00": noon_ms,
        "2024-03-10T14:00:00+02:00": noon_ms,
        "2024-02-30T12:00:00Z": None,
        "2024-03-10": None,
        "now": None,
        "": None,
    }
    assert (
        evaluate_column_function(spark, expected, "string", clock.parse_iso_ms)
        == expected
    )


def test_utc_timestamps_ignore_session_time_zone_dst_gap(spark):
    dst_gap_ms = clock.epoch_ms("2024-03-10 02:30") + 120
    timestamp = clock.epoch_ms_to_timestamp("ms")
    result_df = make_df(spark, [(dst_gap_ms,)], "ms bigint").select(
        timestamp,
        clock.format_iso_timestamp(timestamp),
        clock.to_epoch_seconds(timestamp),
    )
    expected = datetime(2024, 3, 10, 2, 30, 0, 120_000), "2024-03-10T02:30:00.1200000Z"
    assert tuple(result_df.first()) == (*expected, dst_gap_ms // 1000)


def test_pre_epoch_timestamps_round_down(spark):
    assert evaluate_column_function(spark, [-1], "bigint", clock.utc_day) == {
        -1: date(1969, 12, 31)
    }
    assert evaluate_column_function(
        spark, [-1], "bigint", lambda ms: clock.floor_to_multiple(ms, 1000)
    ) == {-1: -1000}


def test_order_day_parses_only_valid_month_first_dates(spark):
    invalid_dates = (
        "2/30/2024",
        "13/1/2024",
        "2024-03-01",
        "3/1/24",
        " 3/1/2024",
        "3/1/2024\n",
        "",
    )
    expected = {"2/29/2024": date(2024, 2, 29), "03/04/2024": date(2024, 3, 4)}
    expected |= dict.fromkeys(invalid_dates)
    assert (
        evaluate_column_function(spark, expected, "string", clock.order_day) == expected
    )


def test_line_values_sum_without_floating_point_error(spark):
    lines_df = make_df(
        spark, [(0.1, 1), (0.2, 1), (0.3, -1)], "price double, quantity bigint"
    )
    assert lines_df.agg(F.sum(money.line_value())).first()[0] == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    lines_df = make_df(session, [(2**62,), (2**62,)], "quantity bigint")
    with pytest.raises(Exception, match="overflows"):
        lines_df.agg(money.checked_sum("quantity")).collect()


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        '{"n": 1, "x": 2, "s": "a\\u00e9", "inner": {"n": 3}, "other": 0}': (
            1,
            2.0,
            "aé",
            (3,),
        ),
        '{"n": "12", "x": "4.95", "s": ""}': (12, 4.95, "", None),
        '{"n": "48213K", "x": "4,95", "s": "kept"}': (None, None, "kept", None),
        '{"n": 1.5, "x": "NaN", "inner": 7}': (None, None, None, None),
        '{"n": 9223372036854775808, "x": true}': (None, None, None, None),
        '{"n": 1, "s" : 12}': (1, None, None, None),
        '{"s": {"n": 1}, "inner": {"n": "x"}}': (None, None, None, (None,)),
        " {} ": (None, None, None, None),
    }
    decoded = evaluate_column_function(
        spark, expected, "string", lambda c: json_values.decode_object(c, RECORD_SCHEMA)
    )
    assert decoded == expected


def test_parsing_returns_null_unless_input_is_a_single_json_object(spark):
    inputs = (
        "",
        "null",
        "42",
        "[{}]",
        '{"n": 1',
        "{} {}",
        "{},{}",
        "{}x",
        "{'n': 1}",
        None,
    )
    typed = evaluate_column_function(
        spark, inputs, "string", lambda c: json_values.decode_object(c, RECORD_SCHEMA)
    )
    untyped = evaluate_column_function(
        spark, inputs, "string", json_values.parse_object
    )
    assert typed == untyped == dict.fromkeys(inputs)


def test_array_elements_extracts_json_objects(spark):
    expected = {
        '[{"n":1}, 2, null, "{}", [{}]]': ['{"n":1}', None, None, None, None],
        "[]": [],
        '[{"n":1}': None,
        "[] []": None,
    }
    assert (
        evaluate_column_function(spark, expected, "string", json_values.array_elements)
        == expected
    )


def test_json_type_is_inferred_from_literal_syntax(spark):
    values = ("1", "12345678901234567890", "1.0", "1e3", '"1"', "true", "{}", "[1]")
    result_df = make_df(spark, zip(values), "text string").select(
        "text", json_values.json_type(parse_json("text"))
    )
    types = (
        "integer",
        "integer",
        "decimal",
        "decimal",
        "string",
        "boolean",
        "object",
        "array",
    )
    assert dict(rows(result_df)) == dict(zip(values, types))


def test_prune_schema_supports_nested_paths():
    schema = prune_schema(ENVELOPE, "op", "source.lsn")
    assert schema.simpleString() == "struct<op:string,source:struct<lsn:bigint>>"
