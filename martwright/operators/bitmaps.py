"""Filter wide rows by a large set of integers or IDs, without shuffling the rows where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, expr, zeroifnull

from martwright.columns import col, quoted
from martwright.runtime import materialize_as_parquet

# 16 MB, enough for 67 million integers in a dense range.
_MAX_BROADCAST_WORDS = 1 << 20
# These Bloom filter parameters give a false positive rate of about 3%.
_VALUES_PER_WORD, _BITS_PER_VALUE = 8, 4


class Bitmap:
    """The set of integers in a column, stored as a table of 64-bit words with one bit per integer.

    The table is broadcast if it has at most `most_words` words, and uses a regular join otherwise. Results are
    exact either way. Each combination of values in the `within` columns, including nulls, has its own set.
    """

    def __init__(
        self,
        values_df: DataFrame,
        name: str,
        within: Sequence[str] = (),
        *,
        most_words: int = _MAX_BROADCAST_WORDS,
    ) -> None:
        value_sql = f"bigint({quoted(name)})"
        self._word = expr(f"shiftright({value_sql}, 6)")
        self._bit = expr(f"shiftleft(1L, int({value_sql} & 63))")
        self._within = {f"_within_{i}": col(column) for i, column in enumerate(within)}
        group_keys = [
            self._word.alias("_word"),
            *(value.alias(alias) for alias, value in self._within.items()),
        ]
        bitmap_df = materialize_as_parquet(
            values_df.groupBy(group_keys).agg(bit_or(self._bit).alias("_bits"))
        )
        self._words = (
            broadcast(bitmap_df) if bitmap_df.count() <= most_words else bitmap_df
        )

    def mark(self, df: DataFrame, flag_col: str, *, listed: bool = True) -> DataFrame:
        """Add a boolean column for set membership, negated if `listed` is False. Null is never a member."""
        join_conditions = [
            self._word == F.col("_word"),
            *(value.eqNullSafe(col(alias)) for alias, value in self._within.items()),
        ]
        is_member = zeroifnull(F.col("_bits").bitwiseAND(self._bit)) != 0
        flagged_df = df.join(self._words, join_conditions, "left").withColumn(
            flag_col, is_member == listed
        )
        return flagged_df.drop("_word", "_bits", *self._within)

    def filter(self, df: DataFrame, *, listed: bool = True) -> DataFrame:
        """Keep rows whose value is in the set, or not in it if `listed` is False. Nulls are always kept."""
        return (
            self.mark(df, "_stays", listed=listed)
            .filter(self._word.isNull() | F.col("_stays"))
            .drop("_stays")
        )


def filter_by_bitmap(
    df: DataFrame,
    values_df: DataFrame,
    name: str,
    *,
    listed: bool = True,
    most_words: int = _MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Keep rows that match `values_df` on column `name`, or that don't if `listed` is False. Nulls are always kept."""
    return Bitmap(values_df, name, most_words=most_words).filter(df, listed=listed)


def prefilter_by_values(
    df: DataFrame,
    values_df: DataFrame,
    name: str,
    *,
    most_words: int = _MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Keep rows where column `name` is null or has a match in `values_df`, plus a few false positives.

    This prunes rows before an exact join, without shuffling them. It uses a Bloom filter of up to `most_words`
    words; exceeding its capacity only raises the false positive rate. Both columns must have the same type.
    """
    num_words = min(values_df.count() // _VALUES_PER_WORD + 1, most_words)
    hash_sql = f"xxhash64({quoted(name)})"
    bit_positions = [
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_VALUE)
    ]
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    word_index = expr(
        f"pmod(shiftright({hash_sql}, {6 * _BITS_PER_VALUE}), {num_words})"
    )
    bloom_filter_df = materialize_as_parquet(
        values_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    joined_df = df.join(
        broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    return joined_df.filter(
        col(name).isNull() | (F.col("_bits").bitwiseAND(bit_mask) == bit_mask)
    ).drop("_word", "_bits")
