"""Missing-value handling. Null and NaN count as missing; blank strings and zero do not."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    from_json,
    isnotnull,
    lit,
    nanvl,
)
from pyspark.sql.types import DoubleType, FloatType

from martwright.columns import ABSENT_COLUMNS, col, data_columns
from martwright.operators.shaping import require_columns


def null_if_nan(df: DataFrame, column: str) -> Column:
    """Return the column with NaN replaced by null."""
    return (
        nanvl(col(column), lit(None)) if _is_float_column(df, column) else col(column)
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    replacements = {
        name: null_if_nan(df, name) for name in df.columns if _is_float_column(df, name)
    }
    return df.withColumns(replacements) if replacements else df


def is_complete(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Check that a row has no missing values in `columns` (default: all data columns).

    Columns that were absent from the row's export are ignored.
    """
    columns = data_columns(df) if columns is None else columns
    checks = {name: isnotnull(null_if_nan(df, name)) for name in columns}
    if ABSENT_COLUMNS in df.columns:
        absent_columns = from_json(ABSENT_COLUMNS, "array<string>")
        checks = {
            name: has_value | array_contains(absent_columns, name)
            for name, has_value in checks.items()
        }
    return reduce(operator.and_, checks.values(), lit(True))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill missing values with a default per column.

    A column keeps its type unless its default is a string: an all-null column is inferred as numeric
    and must be cast to string to hold that default.
    """
    require_columns(df, defaults)
    replacements = {}
    for name, default in defaults.items():
        data_type = "string" if isinstance(default, str) else df.schema[name].dataType
        replacements[name] = coalesce(
            null_if_nan(df, name).cast(data_type), lit(default).cast(data_type)
        )
    return df.withColumns(replacements) if replacements else df


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of `columns` (default: all data columns)."""
    return df.filter(is_complete(df, columns))


def _is_float_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DoubleType | FloatType)
