"""Lineage column names and helpers for quoting and selecting columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

# Position in source order. Unique within a table; lower values come first and gaps are allowed.
ROW_NO = "row_no"
# The run that loaded a row or key into the warehouse.
RUN_NO = "run_no"
# The date the source exported a row.
EXPORT_DATE = "export_date"
# JSON array of the data columns absent from a row's export. Nulls in these columns don't count as missing values.
ABSENT_COLUMNS = "_absent_columns"

LINEAGE_COLUMNS = (ROW_NO, RUN_NO, EXPORT_DATE, ABSENT_COLUMNS)


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL, since file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the column with this literal name."""
    return expr(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def data_columns(df: DataFrame) -> list[str]:
    """Return the names of the source (non-lineage) columns in schema order."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string-typed data columns in schema order."""
    return [
        name
        for name in data_columns(df)
        if isinstance(df.schema[name].dataType, StringType)
    ]
