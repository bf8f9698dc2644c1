"""Strict JSON parsing and casting of JSON values to declared types.

Spark's parsers stop after the first value and ignore trailing content. To detect this, a sentinel
is appended before parsing; reading it back confirms that the input was exactly one complete value.
If an object has duplicate keys, the last value is used.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_reflect,
    try_variant_get,
    udf,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from rowtide.functions.columns import as_column
from rowtide.schemas import TEXT

_END_SENTINEL = "rowtide:end-of-text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_FLOAT_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, regardless of how often ``func`` references it."""
    return transform(array(value), lambda item: func(item))[0]


def _parse_with_schema(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object. Return null if it is malformed or violates ``schema``."""
    wrapped_json = concat(
        lit('{"values":['), text, lit(f'],"mark":"{_END_SENTINEL}"}}')
    )
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("mark", TEXT).add("bad", TEXT)
    )
    parsed = from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "bad"},
    )

    def extract_single_value(wrapper: Column) -> Column:
        is_valid = (
            wrapper["bad"].isNull()
            & (wrapper["mark"] == _END_SENTINEL)
            & (size(wrapper["values"]) == 1)
        )
        return when(is_valid, wrapper["values"][0])

    return _evaluate_once(parsed, extract_single_value)


def _deduplicate_keys(valid_json: Column) -> Column:
    """Deduplicate JSON object keys, keeping the last value for each.

    Variant parsing rejects duplicate keys unless a session-wide config allows them, so these rare
    records are rewritten with Gson, which is bundled with Spark.
    """
    return try_reflect(
        lit("com.google.gson.JsonParser"), lit("parseString"), valid_json
    )


@cache
def decode_object(column: str, schema: StructType) -> Column:
    """Parse exactly one JSON object into a struct of ``schema``. Return null for any other input.

    Numeric strings are coerced, other type mismatches null only the affected field, and unknown
    fields are ignored. Nearly all records match the schema and are handled by ``from_json``. The
    rest fall back to per-field casting, which is several times slower.
    """
    text = col(column)
    parsed = _parse_with_schema(text, schema)
    # from_json accepts any value for a string field, so check for those type mismatches here.
    if string_field_pattern := "|".join(
        map(re.escape, dict.fromkeys(_iter_string_fields(schema)))
    ):
        parsed = when(
            ~text.rlike(rf'[{{,\s]"(?:{string_field_pattern})"\s*+:\s*+[^"n]'), parsed
        )
    return coalesce(
        parsed,
        _evaluate_once(parse_object(text), lambda value: cast_variant(value, schema)),
    )


def _iter_string_fields(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType)
        elif isinstance(field.dataType, StringType):
            yield field.name


def parse_object(text: Column | str) -> Column:
    """Parse exactly one JSON object into a variant, preserving all fields and their types."""
    text = as_column(text)
    parsed_pair = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap_value(pair: Column) -> Column:
        return when(
            value_at(pair, "$[1]").try_cast("string") == _END_SENTINEL,
            value_at(pair, "$[0]"),
        )

    is_valid = _parse_with_schema(text, StructType()).isNotNull()
    deduplicated = when(is_valid, try_parse_json(_deduplicate_keys(text)))
    return when(
        text.rlike(r"^\s*\{"),
        coalesce(_evaluate_once(parsed_pair, unwrap_value), deduplicated),
    )


def array_elements(text: Column | str) -> Column:
    """Split exactly one JSON array into its elements. Return null for any other input.

    Object elements are returned as JSON strings; all other elements become null.
    """
    text = as_column(text)
    wrapped_json = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))

    def unwrap_value(pair: Column) -> Column:
        return when(get(get(pair, 1), 0) == _END_SENTINEL, get(pair, 0))

    def restore_quotes(elements: Column) -> Column:
        # String elements lose their quotes during parsing and could be mistaken for objects.
        is_ambiguous = text.contains('"{') | text.contains(r'"\u007')
        variants = from_json(_deduplicate_keys(text), "array<variant>")
        serialized = transform(variants, lambda value: to_json(value))
        return when(elements.isNotNull() & is_ambiguous, serialized).otherwise(elements)

    elements = _evaluate_once(
        _evaluate_once(
            from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS),
            unwrap_value,
        ),
        restore_quotes,
    )
    return transform(elements, lambda element: when(element.startswith("{"), element))


def repair_truncated_array(text: Column | str) -> Column:
    """Repair a truncated JSON array by closing it after its last complete element."""

    def close_array(array_json: str) -> str:
        decoder = json.JSONDecoder()
        end = array_json.index("[") + 1
        separator_re = re.compile(r"\s*", re.ASCII)
        comma_re = re.compile(r"\s*,\s*", re.ASCII)
        with suppress(ValueError, RecursionError):
            while separator := separator_re.match(array_json, end):
                end, separator_re = (
                    decoder.raw_decode(array_json, separator.end())[1],
                    comma_re,
                )
        return array_json[:end] + "]"

    return udf(close_array, TEXT, useArrow=True)(text)


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a parsed column that is evaluated once per row.

    The optimizer inlines a plain projection into every filter that references it, which would
    repeat the parsing. Wrapping the expression in a generator blocks predicate pushdown.
    """
    return df.withColumn(name, explode_outer(array(parse_expr)))


def value_at(value: Column | str, path: str) -> Column:
    """Extract the variant at a path such as ``$.source.lsn``, or null if the path is missing."""
    return try_variant_get(value, path, "variant")


def fields_at(value: Column | str, path: str = "$") -> Column:
    """Extract the object at ``path`` as a map of variants, or null if it is not an object."""
    return try_variant_get(value, path, "map<string,variant>")


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether a variant contains an object at ``path``."""
    return try_variant_get(value, path, "struct<>").isNotNull()


def is_present(value: Column) -> Column:
    """Check that a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return a non-null variant's type: string, integer, decimal, boolean, object or array."""
    spark_type = schema_of_variant(value)
    exceeds_int64 = spark_type.rlike(r"^DECIMAL\((?:19|[23]\d),0\)")
    return (
        when(is_object(value), "object")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "integer")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(exceeds_int64, "integer")
        .otherwise("decimal")
    )


def cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant to ``target_type``, coercing numeric strings. Other mismatches become null."""
    if isinstance(target_type, VariantType):
        return value
    if isinstance(target_type, StructType):
        fields = (
            cast_variant(value_at(value, f"$.{field.name}"), field.dataType).alias(
                field.name
            )
            for field in target_type
        )
        return when(is_object(value), struct(*fields))

    spark_type = schema_of_variant(value)
    text = value.try_cast("string")
    if isinstance(target_type, StringType):
        return when(spark_type == "STRING", text)
    if isinstance(target_type, LongType):
        is_integer = spark_type.isin("BIGINT", "STRING") & text.rlike(_INTEGER_PATTERN)
        return when(is_integer, text.try_cast("bigint"))
    if isinstance(target_type, DoubleType):
        return when(text.rlike(_FLOAT_PATTERN), text.try_cast("double"))
    raise TypeError(f"Cannot conform JSON to {target_type.simpleString()}.")
