"""Exact profiling of staged tables, for choosing keys, defaults and types before a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    get,
    length,
    lit,
    min_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from martwright.columns import EXPORT_DATE, col, data_columns, text_columns
from martwright.functions.text import clean_text
from martwright.operators.cleaning import (
    profile_timestamp_columns,
    meets_timestamp_threshold,
)
from martwright.operators.missing import null_if_nan
from martwright.operators.shaping import (
    explode_entries,
    union_by_name,
    union_with_source_label,
)


def null_columns(df: DataFrame) -> DataFrame:
    """Return `column_name`, `column_no` and `missing_count` for each data column with missing values."""
    columns = data_columns(df)
    counts_df = df.agg(
        *[count_if(null_if_nan(df, name).isNull()).alias(name) for name in columns]
    )
    column_stats = explode_entries(
        {"column_name": name, "column_no": i, "missing_count": col(name)}
        for i, name in enumerate(columns, 1)
    )
    return counts_df.select(column_stats).filter(F.col("missing_count") > 0)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, missing and distinct counts, top value frequency, min and max per table and data column.

    For string columns, min and max are lengths. Each table is scanned once. Aggregating by value first
    keeps distinct counts exact without any single task holding all of a column's values.
    """
    columns = [
        (table, name) for table, df in tables.items() for name in data_columns(df)
    ]
    column_indexes = {column: i for i, column in enumerate(columns)}
    unpivoted_df = union_by_name(
        _unpivot_columns(
            df, {name: column_indexes[table, name] for name in data_columns(df)}
        )
        for table, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy("column_no", "whole", "real", "text").agg(
        count("*").alias("rows")
    )

    # Add a zero-count placeholder per column so that the columns of empty tables still appear in the profile.
    placeholders_df = unpivoted_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS column_no", "0L AS rows")
    value_counts_df = value_counts_df.unionByName(
        placeholders_df, allowMissingColumns=True
    )

    measure = coalesce(
        "real", F.col("whole").cast("double"), length("text").cast("double")
    )
    profile_df = value_counts_df.groupBy("column_no").agg(
        get(lit([table for table, _ in columns]), "column_no").alias("source_name"),
        get(lit([name for _, name in columns]), "column_no").alias("column_name"),
        F.sum("rows").alias("row_count"),
        F.sum(when(measure.isNull(), F.col("rows"))).alias("missing_count"),
        count(measure).alias("distinct_count"),
        F.max(when(measure.isNotNull(), F.col("rows")).otherwise(0)).alias("top_count"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
    )
    return profile_df.drop("column_no")


def type_drift(df: DataFrame) -> DataFrame:
    """Run timestamp inference per string column and export month, flagging deviations from the overall result."""
    monthly_df = df.withColumn("export_month", trunc(EXPORT_DATE, "month"))
    profile_df = profile_timestamp_columns(
        monthly_df, text_columns(df), by=["export_month"]
    )
    window = Window.partitionBy("column_name")
    is_timestamp_overall = meets_timestamp_threshold(
        F.sum("valid_count").over(window), F.sum("row_count").over(window)
    )
    drifted = (F.col("is_time") != is_timestamp_overall).alias("drifted")
    return profile_df.select(
        "column_name", "export_month", "row_count", "valid_count", "is_time", drifted
    )


def spelling_variants(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the raw spellings that normalize to each cleaned value.

    `tables_by_column` maps each column name to its table. Spellings are aggregated before cleaning,
    so each is cleaned once rather than once per row.
    """
    values_df = union_with_source_label(
        {
            name: df.select(col(name).alias("spelling")).dropna()
            for name, df in tables_by_column.items()
        },
        "column_name",
    )
    spelling_counts_df = values_df.groupBy("column_name", "spelling").agg(
        count("*").alias("rows")
    )
    return spelling_counts_df.groupBy(
        "column_name", clean_text(F.col("spelling")).alias("cleaned_value")
    ).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("spellings"),
        min_by("spelling", struct(-F.col("rows"), "spelling")).alias("top_spelling"),
        F.max("rows").alias("top_count"),
    )


def _unpivot_columns(df: DataFrame, column_indexes: Mapping[str, int]) -> DataFrame:
    """Unpivot to one row per cell, with the value in whichever of `whole`, `real` and `text` holds it without loss."""
    field_types = {"whole": "bigint", "real": "double", "text": "string"}
    null_fields = {
        field: lit(None).cast(data_type) for field, data_type in field_types.items()
    }

    def build_entry(name: str) -> dict[str, object]:
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            field = "whole"
        else:
            field = "real" if isinstance(data_type, FractionalType) else "text"
        return {
            "column_no": column_indexes[name],
            **null_fields,
            field: null_if_nan(df, name).cast(field_types[field]),
        }

    return df.select(explode_entries(map(build_entry, column_indexes)))
