"""Helpers for quoting, casting, combining and comparing columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import StructField


def quoted(*names: str) -> str:
    """Backtick-quote a SQL identifier, joining multiple parts into a qualified name."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def build_cast_exprs(
    source_fields: Iterable[StructField], target_fields: Iterable[StructField]
) -> list[str]:
    """Build SQL casts to ``target_fields``, using null for any missing from ``source_fields``.

    Fields that already have the target type are not cast or aliased. Each alias doubles the filter
    constraints the optimizer tracks, which adds seconds of planning for a filter on many columns.
    """
    source_types = {field.name: field.dataType for field in source_fields}

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            return name
        value = "NULL" if source_type is None else name
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {name}"

    return [build_cast_expr(field) for field in target_fields]


def align_to_schema(
    df: DataFrame, target_fields: Iterable[StructField], *extra_exprs: str
) -> DataFrame:
    """Select ``target_fields``, cast using ``build_cast_exprs``, plus any ``extra_exprs``."""
    return df.selectExpr(*build_cast_exprs(df.schema, target_fields), *extra_exprs)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where all named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def differing_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated fields that differ between two structs (null-safe comparison)."""
    return concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in fields}
    )
