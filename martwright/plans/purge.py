"""Cascading deletes across parent and child tables."""

from collections.abc import Sequence

from pyspark.sql import Column

from martwright.columns import ROW_NO, col
from martwright.operators.dedup import keep_last
from martwright.runtime import map_concurrently, materialize
from martwright.sources.tables import Table


def purge(
    parent: Table, children: Sequence[Table], key: str, delete_condition: Column
) -> None:
    """Delete from every table all rows for keys whose latest `parent` row matches `delete_condition`.

    Child rows are deleted first, so an interrupted purge leaves no orphans. The parent table still
    identifies the keys to delete, so rerunning completes the purge.
    """
    latest_df = keep_last(
        parent.read().select(ROW_NO, col(key), delete_condition.alias("_doomed")), [key]
    )
    keys_to_delete = materialize(latest_df.filter("_doomed").select(col(key)))
    map_concurrently(lambda child: child.delete(keys_to_delete), children)
    parent.delete(keys_to_delete)
