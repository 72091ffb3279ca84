"""Key-based comparison of an incoming batch with a stored table. Keys are compared null-safely by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, struct, when, zeroifnull

from martwright.columns import ROW_NO, cols, data_columns
from martwright.functions.text import concat_flag_names
from martwright.operators.dedup import keep_first
from martwright.operators.joins import HotKeys, join_on_keys
from martwright.operators.shaping import union_with_source_label

STORED_SUFFIX = "_final"
MATCH_STATE = "match_state"


def new_rows(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows whose key is not in `other_df`. Only the key columns of `other_df` are read."""
    existing_keys_df = other_df.select(cols(keys)).distinct()
    return join_on_keys(
        df, existing_keys_df, keys, "left_anti", nulls_match=nulls_match, hot=hot
    )


def deduplicate_new_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine `keep_first` and `new_rows` in a single shuffle, rather than one for each side of each step."""
    existing_keys_df = other_df.select(*cols(keys), lit(True).alias("_known"))
    return (
        keep_first(df, keys, lookup=existing_keys_df)
        .filter("_known IS NULL")
        .drop("_known")
    )


def filter_existing_rows(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows whose key is in `other_df`. Duplicate keys in `other_df` do not multiply rows."""
    existing_keys_df = other_df.select(cols(keys)).distinct()
    return join_on_keys(
        df, existing_keys_df, keys, "left_semi", nulls_match=nulls_match, hot=hot
    )


def matched_rows(
    staged_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner join staged and stored rows by key, returning every pair whether or not it changed.

    Stored non-key columns that also exist on the staged side get the suffix `_final`. `hot` describes
    the stored side, where duplicate keys accumulate over time.
    """
    stored_df = _suffix_shared_columns(stored_df, staged_df, keys)
    joined_df = join_on_keys(
        stored_df, staged_df, keys, "inner", nulls_match=True, hot=hot
    )
    return joined_df.select(
        *cols(staged_df.columns),
        *cols(name for name in stored_df.columns if name not in keys),
    )


def match_indicator(
    staged_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return `matched_rows` with `match_state` 'both', plus the unmatched staged rows as 'left_only'.

    A single outer join would return the same rows, but cannot split a hot key on the stored side.
    """
    matched_df = matched_rows(staged_df, stored_df, keys, hot).withColumn(
        MATCH_STATE, lit("both")
    )
    unmatched_df = new_rows(staged_df, stored_df, keys).withColumn(
        MATCH_STATE, lit("left_only")
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def compute_change_set(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Compare the first old row and the first new row per key, in one aggregation over both sides.

    `change_kind` is 'insert', 'update', 'unchanged' or 'not_delivered'. An update also lists its
    `changed_columns`. `old_row_no` and `new_row_no` identify the rows that were compared.
    """
    version = struct(ROW_NO, *cols(compare_columns))
    combined_df = old_df.select(*cols(keys), version.alias("old")).unionByName(
        new_df.select(*cols(keys), version.alias("new")), allowMissingColumns=True
    )
    first_rows_df = combined_df.groupBy(cols(keys)).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )

    before, after = col("old"), col("new")
    changed_columns = concat_flag_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in compare_columns}
    )
    change_kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "not_delivered")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    return first_rows_df.select(
        *cols(keys),
        change_kind.alias("change_kind"),
        when(change_kind == "update", changed_columns).alias("changed_columns"),
        before[ROW_NO].alias("old_row_no"),
        after[ROW_NO].alias("new_row_no"),
    )


def count_changes(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row that counts the batch's keys by change type.

    `new_keys` are not yet stored, and their `new_rows` are what an append inserts. The rest are
    `unchanged_keys` if their incoming and stored rows hold the same values, otherwise `changed_keys`.
    `stale_rows` are the stored rows of changed keys, which an append keeps and an upsert replaces.
    """
    columns = data_columns(batch_df)
    combined_df = union_with_source_label(
        {
            "delivered": batch_df.select(cols(columns)),
            "stored": stored_df.select(cols(columns)),
        },
        "_side",
    )
    version_counts_df = combined_df.groupBy(cols(columns)).agg(
        count_if(col("_side") == "delivered").alias("_delivered"),
        count_if(col("_side") == "stored").alias("_stored"),
    )
    key_counts_df = version_counts_df.groupBy(cols(keys)).agg(
        F.sum("_delivered").alias("_delivered"),
        F.sum("_stored").alias("_stored"),
        bool_and(col("_delivered") == col("_stored")).alias("_same"),
    )
    is_new = col("_stored") == 0
    is_changed = ~is_new & ~col("_same")
    return key_counts_df.filter("_delivered > 0").agg(
        count_if(is_new).alias("new_keys"),
        count_if(is_changed).alias("changed_keys"),
        count_if("_same").alias("unchanged_keys"),
        zeroifnull(F.sum(when(is_new, col("_delivered")))).alias("new_rows"),
        zeroifnull(F.sum(when(is_changed, col("_stored")))).alias("stale_rows"),
    )


def _suffix_shared_columns(
    stored_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    renames = {
        name: name + STORED_SUFFIX
        for name in stored_df.columns
        if name in staged_df.columns and name not in keys
    }
    collisions = sorted(
        set(renames.values()) & {*staged_df.columns, *stored_df.columns}
    )
    if collisions:
        raise ValueError(
            f"Stored values would be shown as {collisions}, but those columns exist already"
        )
    return stored_df.withColumnsRenamed(renames)
