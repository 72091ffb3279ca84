"""Compact binary encoding of hashed ids to reduce shuffle size.

Spark's default shuffle codec can't compress random hex strings, even though two digits fit in one byte.
A trailing tag byte distinguishes packed hex ids from all other ids, which are stored as UTF-8, so two
encoded ids are equal if and only if the original ids are equal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from martwright.columns import quoted


def id_to_binary(column_name: str) -> Column:
    """Encode an id column as binary, preserving nulls."""
    id_string = f"string({quoted(column_name)})"
    is_hex = (
        rf"octet_length({id_string}) % 2 = 0 AND {id_string} RLIKE r'\A[0-9a-f]++\z'"
    )
    return expr(
        f"IF({is_hex}, concat(unhex({id_string}), X'00'), concat(binary({id_string}), X'01'))"
    )


def id_from_binary(column_name: str) -> Column:
    """Decode a column encoded by `id_to_binary` back to the original id string."""
    encoded = quoted(column_name)
    payload = f"substring({encoded}, 1, length({encoded}) - 1)"
    return expr(
        f"IF(substring({encoded}, -1) = X'00', lower(hex({payload})), string({payload}))"
    )
