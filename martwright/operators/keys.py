"""Surrogate keys: dense integers that replace hashed ids.

A key map is a table of `hashed_id` and `surrogate_id`. It grows with the data, so it is always
joined and never collected. Ids are compared as exact strings, and null is treated as a regular id.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import BinaryType, StringType

from martwright.columns import ROW_NO, RUN_NO, col
from martwright.functions.ids import id_to_binary, id_from_binary
from martwright.operators.joins import HotKeys, find_hot_keys, join_on_keys
from martwright.operators.matching import filter_existing_rows
from martwright.operators.ordering import add_row_numbers

HASHED_ID = "hashed_id"
SURROGATE_ID = "surrogate_id"
PARTITION_KEY = "_gathered_by"

# Maps each id column name to its key map.
KeyMaps = Mapping[str, DataFrame]


def cast_ids_to_string(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Cast ids to string, since schema inference may read them as numeric in one table but not another."""
    non_string_ids = [
        name for name in id_columns if df.schema[name].dataType != StringType()
    ]
    return (
        df.withColumns({name: col(name).cast("string") for name in non_string_ids})
        if non_string_ids
        else df
    )


def pack_ids(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Encode ids with `id_to_binary`. Binary ids join and group identically but are cheaper to shuffle."""
    binary_ids = {name: id_to_binary(name) for name in id_columns}
    return df.withColumns(binary_ids) if binary_ids else df


def assign_surrogate_keys(
    df: DataFrame,
    id_column: str,
    *,
    order: str | Column = ROW_NO,
    known: DataFrame | None = None,
    start: int = 0,
) -> DataFrame:
    """Build a key map that numbers the distinct ids from `start` in order of first appearance.

    Ids already in the `known` map are excluded. If `df` has a `run_no`, each id keeps its earliest one.
    """
    run_columns = [RUN_NO] if RUN_NO in df.columns else []
    order = col(order) if isinstance(order, str) else order
    ids_df = df.select(
        id_to_binary(id_column).alias(HASHED_ID), order.alias("seen"), *run_columns
    )
    if known is not None:
        ids_df = ids_df.unionByName(
            known.select(id_to_binary(HASHED_ID).alias(HASHED_ID)),
            allowMissingColumns=True,
        )
    # Each known id adds a row with a null `seen`, so the same shuffle also acts as an anti join.
    first_seen_df = ids_df.groupBy(HASHED_ID).agg(
        expr("bool_and(seen IS NOT NULL) AS is_new"),
        *[F.min(name).alias(name) for name in ["seen", *run_columns]],
    )
    numbered_df, next_number = add_row_numbers(
        first_seen_df.filter("is_new").drop("is_new"), SURROGATE_ID, ["seen"], start
    )
    numbered_df = numbered_df.withColumn(HASHED_ID, id_from_binary(HASHED_ID))
    # With no new ids, `limit(0)` lets the optimizer prune downstream work.
    return (numbered_df if next_number > start else numbered_df.limit(0)).select(
        SURROGATE_ID, HASHED_ID, *run_columns
    )


def remap_keys(
    df: DataFrame,
    key_maps: KeyMaps,
    *,
    hot: HotKeys | None = None,
    as_of_run: bool = False,
) -> DataFrame:
    """Replace each id with its surrogate key, or with null if the id is not in its key map.

    Column names and order are preserved. With `as_of_run`, an id first seen in a later run than the
    row's own maps to null. A column may be encoded with `pack_ids` as long as its key map is too.
    """
    df = cast_ids_to_string(
        df,
        [
            name
            for name in key_maps
            if key_maps[name].schema[HASHED_ID].dataType != BinaryType()
        ],
    )
    hot = find_hot_keys(df, *key_maps) if hot is None else hot
    for name, key_map in key_maps.items():
        df = _lookup_surrogate_key(
            df, name, key_map, name, as_of_run=as_of_run, nulls_match=True, hot=hot
        )
    return df


def remap_and_partition(
    df: DataFrame, id_column: str, key_map: DataFrame, *, as_of_run: bool = False
) -> DataFrame:
    """Remap one binary id column with no hot keys as in `remap_keys`, keeping the id as `PARTITION_KEY`.

    The join partitions the rows by id, so grouping by that column and any others needs no further
    shuffle. Spark only recognizes this partitioning after a plain equality join, so null is encoded
    as empty bytes, which cannot collide with any binary id.
    """
    df = df.withColumn(PARTITION_KEY, coalesce(col(id_column), lit(b"")))
    key_map = key_map.withColumn(HASHED_ID, coalesce(HASHED_ID, lit(b"")))
    return _lookup_surrogate_key(
        df, id_column, key_map, PARTITION_KEY, as_of_run=as_of_run
    )


def drop_orphans(
    df: DataFrame, parents: Mapping[str, DataFrame], hot: HotKeys | None = None
) -> DataFrame:
    """Keep the rows whose foreign keys all exist in the same-named column of their parent tables."""
    hot = find_hot_keys(df, *parents) if hot is None else hot
    for foreign_key, parent_df in parents.items():
        df = filter_existing_rows(df, parent_df, [foreign_key], hot=hot)
    return df


def _lookup_surrogate_key(
    df: DataFrame,
    column: str,
    key_map: DataFrame,
    join_key: str,
    *,
    as_of_run: bool,
    **join_kwargs: object,
) -> DataFrame:
    """Set `column` to the surrogate key of the id in `join_key`."""
    lookup_columns = [
        F.col(HASHED_ID).alias(join_key),
        F.col(SURROGATE_ID).alias("_surrogate"),
    ]
    surrogate_key = F.col("_surrogate")
    if as_of_run:
        lookup_columns.append(F.col(RUN_NO).alias("_known_since"))
        surrogate_key = when(F.col("_known_since") <= F.col(RUN_NO), surrogate_key)
    df = join_on_keys(df, key_map.select(lookup_columns), [join_key], **join_kwargs)
    return df.withColumn(column, surrogate_key).drop("_surrogate", "_known_since")
