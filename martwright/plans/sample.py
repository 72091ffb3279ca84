"""Referentially consistent sampling of related tables, for tests and development."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from martwright.columns import col
from martwright.model import Model, TableSpec, get_id_owner_tables
from martwright.operators.joins import find_hot_keys
from martwright.operators.matching import filter_existing_rows
from martwright.operators.shaping import union_by_name
from martwright.plans.conform import Tables
from martwright.runtime import map_concurrently
from martwright.sources.tables import Zone

_HASH_BUCKETS = 1_000_000


def sample_related(
    model: Model,
    staged: Tables,
    id_column: str,
    fraction: float,
    target: Zone,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Write and return all rows for a `fraction` of the `id_column` values, plus the parent rows they reference.

    Ids are sampled by hash alone, so the selection is stable across runs and as the tables grow,
    and child rows of unsampled ids are filtered out during the scan.
    """
    owners = get_id_owner_tables(model)
    is_sampled = (
        pmod(xxhash64(col(id_column), lit(seed)), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )
    is_sampled &= col(id_column).isNotNull()
    sampled_owner_df = staged[owners[id_column].name].filter(is_sampled)
    specs_with_id = [spec for spec in model if id_column in spec.id_columns]
    parent_specs = [
        spec
        for spec in model
        if spec not in specs_with_id and _get_child_tables(spec, specs_with_id)
    ]

    def write_sample(
        spec: TableSpec, df: DataFrame, join_key: str, keys_df: DataFrame
    ) -> DataFrame:
        table = target.table(spec.name)
        table.replace(
            filter_existing_rows(
                df,
                keys_df,
                [join_key],
                nulls_match=False,
                hot=find_hot_keys(df, join_key),
            )
        )
        return table.read()

    def sample_by_id(spec: TableSpec) -> DataFrame:
        return write_sample(
            spec, staged[spec.name].filter(is_sampled), id_column, sampled_owner_df
        )

    sampled = map_concurrently(sample_by_id, specs_with_id)

    def sample_parent(spec: TableSpec) -> DataFrame:
        referenced_ids = union_by_name(
            sampled[child].select(col(spec.own_id))
            for child in _get_child_tables(spec, specs_with_id)
        )
        return write_sample(spec, staged[spec.name], spec.own_id, referenced_ids)

    sampled |= map_concurrently(sample_parent, parent_specs)
    return {spec.name: sampled[spec] for spec in model if spec in sampled}


def _get_child_tables(
    parent: TableSpec, candidates: Sequence[TableSpec]
) -> list[TableSpec]:
    return [spec for spec in candidates if parent.own_id in spec.foreign_keys]
