"""Helpers for dropping columns, aligning schemas, and creating and unioning DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, stack
from pyspark.sql.types import StructType

from martwright.columns import col, cols, quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"No such columns: {missing_columns}. The table has {df.columns}"
        )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises on unknown names, so a typo can't leak a column."""
    require_columns(df, columns)
    return df.drop(*columns) if columns else df


def select_columns_by_suffix(
    df: DataFrame, suffix: str, also: Iterable[str] = ()
) -> DataFrame:
    """Select the columns that end in `suffix` or are listed in `also`."""
    also = set(also)
    return df.select(
        cols(name for name in df.columns if name.endswith(suffix) or name in also)
    )


def drop_columns_by_suffix(
    df: DataFrame, suffix: str, also: Iterable[str] = ()
) -> DataFrame:
    """Drop the columns that end in `suffix` or are listed in `also`."""
    return drop_columns(
        df, *[name for name in df.columns if name.endswith(suffix)], *also
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder the columns of `df` to match `schema`, resolving them by name.

    Columns missing from `df` are filled with nulls. Columns missing from `schema` raise a
    `ValueError`, since their values would be lost.
    """
    extra_columns = [name for name in df.columns if name not in schema.names]
    if extra_columns:
        raise ValueError(
            f"The target has no columns {extra_columns}. It has {schema.names}"
        )
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {
        field.name: (col(field.name) if field.name in source_types else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if source_types.get(field.name) != field.dataType
    }
    return df.withColumns(cast_exprs).selectExpr(*map(quoted, schema.names))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(0).select().limit(0).to(schema.toNullable())


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of strings or numbers. Unlike `createDataFrame`, this needs no Python workers."""
    columns = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source_label(
    dfs: Mapping[str, DataFrame], label_column: str = "source_name"
) -> DataFrame:
    """Union the DataFrames by name, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Build a `select` expression that emits one row per entry. Entries must share column names and types."""
    entries = list(entries)
    columns = list(entries[0])
    return stack(
        lit(len(entries)), *[lit(entry[name]) for entry in entries for name in columns]
    ).alias(*columns)
