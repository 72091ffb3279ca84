"""Helpers that summarize all warehouse tables in a single DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, length, lit, timestamp_diff
from pyspark.sql.types import StringType, TimestampNTZType

from martwright.columns import ROW_NO, col, data_columns
from martwright.operators.shaping import explode_entries, union_with_source_label
from martwright.plans.conform import Tables

ID_COLUMNS = ("customer_id", "order_id", "product_id", "seller_id", "review_id")


def select_row_ids(tables: Tables, *lineage_cols: str) -> DataFrame:
    """Select `source_name`, `row_no`, any extra `lineage_cols` and the surrogate keys from every table."""

    def get_id_columns(df: DataFrame) -> list[Column]:
        return [
            F.col(name) if name in df.columns else lit(None).cast("bigint").alias(name)
            for name in ID_COLUMNS
        ]

    return union_with_source_label(
        {
            name: df.select(ROW_NO, *lineage_cols, *get_id_columns(df))
            for name, df in tables.items()
        }
    )


def id_sum(df: DataFrame) -> Column:
    """Return an aggregate expression that sums a table's surrogate keys, as a cheap checksum for ID changes."""
    row_sum = sum((F.col(name) for name in ID_COLUMNS if name in df.columns), lit(0))
    return coalesce(F.sum(row_sum), lit(0)).alias("id_sum")


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Return each data column's type, row and null counts, and sum of values, string lengths or epoch minutes."""

    def build_column_stats(name: str) -> dict[str, object]:
        data_type = df.schema[name].dataType
        measure = col(name)
        if data_type == StringType():
            measure = length(measure)
        elif data_type == TimestampNTZType():
            measure = timestamp_diff(
                "MINUTE", lit("1970-01-01").cast(data_type), measure
            )
        return {
            "column_name": name,
            "data_type": data_type.simpleString(),
            "row_count": count("*"),
            "null_count": count_if(col(name).isNull()),
            "value_sum": coalesce(F.sum(measure.cast("double")), lit(0.0)),
        }

    return df.select(
        explode_entries(build_column_stats(name) for name in data_columns(df))
    )


def compute_table_totals(tables: Tables) -> DataFrame:
    """Return `stored_rows` and `id_sum` for each table, including empty tables."""
    row_count = count("*").alias("stored_rows")
    return union_with_source_label(
        {name: df.agg(row_count, id_sum(df)) for name, df in tables.items()}
    )
