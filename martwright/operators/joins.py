"""Equi-joins that handle data skew by salting hot keys.

Broadcasts are never forced. Spark broadcasts the tables it estimates to be small and shuffles the
rest. In a shuffle, hot keys are salted so that no single task receives all rows for one of them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.columns import ROW_NO, col, cols
from martwright.operators.shaping import explode_entries

# Maps each join key (a tuple of column names) to the hashes of the values to salt.
HotKeys = Mapping[tuple[str, ...], Sequence[int]]

HOT_KEY_ROWS = 10_000
_SAMPLE_FRACTION = 0.01
_MAX_HOT_VALUES = 100
_TINY_TABLE_BYTES = 1 << 20


def find_hot_keys(rows: DataFrame, *keys: str | Sequence[str]) -> HotKeys:
    """Find the values of each key that occur in more than about `HOT_KEY_ROWS` rows.

    One sampled scan of the key columns covers all keys, so call this on a stored table and reuse the
    result for every downstream join. Only the most frequent values are returned; any other accounts
    for under 1% of the rows and is left to adaptive query execution. The result only affects
    partitioning, never the output of a join.
    """
    keys = [(key,) if isinstance(key, str) else tuple(key) for key in keys]
    if not keys:
        return {}
    hashes = explode_entries(
        {"key_no": i, "value": xxhash64(*cols(key))} for i, key in enumerate(keys)
    )
    most_frequent = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("key_no", "value")
        .agg(count("*").alias("sampled"))
        .filter(F.col("sampled") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("sampled"), "value")
        .take(_MAX_HOT_VALUES * len(keys))
    )
    return {
        key: [row.value for row in most_frequent if row.key_no == i]
        for i, key in enumerate(keys)
    }


def find_hot_keys_if_large(rows: DataFrame, *keys: str | Sequence[str]) -> HotKeys:
    """Run `find_hot_keys`, skipping the scan if the table is small enough to broadcast."""
    return {} if not keys or is_broadcastable(rows) else find_hot_keys(rows, *keys)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def avoid_broadcast_unless_tiny(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a repeatedly joined table unless it is tiny, as each broadcast collects it again."""
    return (
        table.hint("merge")
        if _estimate_size_bytes(table) > _TINY_TABLE_BYTES
        else table
    )


def join_on_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `table` that has few rows per key, adding the table's non-key columns.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Rows with a `hot` key are salted across all
    shuffle partitions, and only the table's rows for those keys are replicated for each salt.
    """
    aliases = {name: f"_key_{i}" for i, name in enumerate(keys)}
    table = table.withColumnsRenamed(aliases)
    join_conditions = [
        col(name).eqNullSafe(col(alias)) if nulls_match else col(name) == col(alias)
        for name, alias in aliases.items()
    ]
    hot_hashes = (hot or {}).get(tuple(keys))
    if hot_hashes:
        num_buckets = num_salt_buckets(rows)
        # Cast to the left side's types, because equal values of different types hash differently.
        table_key = [
            col(alias).try_cast(rows.schema[name].dataType)
            for name, alias in aliases.items()
        ]
        rows = rows.withColumn(
            "_salt", assign_salt(rows, cols(keys), hot_hashes, num_buckets)
        )
        table = table.withColumn(
            "_table_salt", explode_salts(table_key, hot_hashes, num_buckets)
        )
        join_conditions.append(F.col("_salt") == F.col("_table_salt"))
    return rows.join(table, join_conditions, how).drop(
        *aliases.values(), "_salt", "_table_salt"
    )


def is_hot_key(key: Sequence[Column], hot_hashes: Sequence[int]) -> Column:
    """Check whether the key's hash is among those returned by `find_hot_keys`. Never null."""
    return xxhash64(*key).isin(*hot_hashes)


def num_salt_buckets(rows: DataFrame) -> int:
    """Return the salt bucket count. Salts are hash-partitioned, so an even spread needs several per partition."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_salt(
    rows: DataFrame, key: Sequence[Column], hot_hashes: Sequence[int], num_buckets: int
) -> Column:
    """Return the salt for the skewed side. It is derived from the row, so task retries are deterministic."""
    hash_columns = [ROW_NO] if ROW_NO in rows.columns else rows.columns
    salt = pmod(xxhash64(*cols(hash_columns)), lit(num_buckets)).cast("int")
    return when(is_hot_key(key, hot_hashes), salt).otherwise(0)


def explode_salts(
    key: Sequence[Column], hot_hashes: Sequence[int], num_buckets: int
) -> Column:
    """Replicate each row on the non-skewed side once for every possible salt of its key."""
    max_salt = when(is_hot_key(key, hot_hashes), num_buckets - 1).otherwise(0)
    return explode(sequence(lit(0), max_salt))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
