"""Transform related tables: deduplicate, fill defaults, remap keys and clean.

The order of the steps determines which rows are kept, so it is part of the job's contract:

1. Keep the first occurrence of each row, even if it is incomplete and a later duplicate is not.
2. Fill missing values in columns that have a default.
3. Replace hashed ids with surrogate keys. Every id in the owning table has one, even if its row is dropped.
4. Parse the time columns and normalise all other text.
5. Drop rows with an unknown parent, an invalid timestamp or any other missing value.
6. Deduplicate again, as cleaning can create new duplicates.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martwright.columns import (
    ABSENT_COLUMNS,
    EXPORT_DATE,
    ROW_NO,
    RUN_NO,
    col,
    cols,
    data_columns,
    text_columns,
)
from martwright.model import Model, TableSpec, get_id_owner_tables
from martwright.operators.bitmaps import Bitmap, filter_by_bitmap, prefilter_by_values
from martwright.operators.cleaning import (
    clean_columns,
    drop_invalid_timestamps,
    infer_timestamp_columns,
)
from martwright.operators.dedup import keep_first
from martwright.operators.joins import (
    find_hot_keys,
    find_hot_keys_if_large,
    is_hot_key,
    is_broadcastable,
    join_on_keys,
    avoid_broadcast_unless_tiny,
)
from martwright.operators.keys import (
    PARTITION_KEY,
    HASHED_ID,
    SURROGATE_ID,
    KeyMaps,
    pack_ids,
    remap_and_partition,
    remap_keys,
)
from martwright.operators.matching import (
    deduplicate_new_rows,
    filter_existing_rows,
    new_rows,
)
from martwright.operators.missing import (
    drop_incomplete,
    fill_defaults,
    replace_nan_with_null,
)
from martwright.operators.shaping import union_by_name
from martwright.runtime import map_concurrently, materialize, materialize_as_parquet

Tables = Mapping[str, DataFrame]
# Time columns by table name. They are inferred for any table that is not listed.
TimeColumns = Mapping[str, Sequence[str]]


def get_declared_time_columns(model: Model) -> TimeColumns:
    """Return the model's declared time columns. Using them skips inference and keeps schemas stable across runs."""
    return {spec.name: spec.time_columns for spec in model}


def get_owner_tables(model: Model, staged: Tables) -> dict[str, DataFrame]:
    """Map each hashed id column to the table that owns it, if that table is in `staged`."""
    return {
        name: staged[spec.name]
        for name, spec in get_id_owner_tables(model).items()
        if spec.name in staged
    }


def get_dedup_columns(rows: DataFrame, spec: TableSpec) -> list[str]:
    return list(spec.dedup_key or data_columns(rows))


def get_cleanable_columns(rows: DataFrame, spec: TableSpec) -> list[str]:
    return [name for name in text_columns(rows) if name not in spec.id_columns]


def cleaning_can_create_duplicates(rows: DataFrame, spec: TableSpec) -> bool:
    """Return whether cleaning or defaults can make distinct dedup keys equal. Key remapping alone never does."""
    return not {*get_cleanable_columns(rows, spec), *spec.defaults}.isdisjoint(
        get_dedup_columns(rows, spec)
    )


def vote_on_times(rows: DataFrame, spec: TableSpec) -> Sequence[str]:
    """Infer time columns: the text columns where at least half of the deduplicated rows hold a valid timestamp.

    An empty table falls back to its declared time columns.
    """
    candidates = get_cleanable_columns(rows, spec)
    inferred = (
        infer_timestamp_columns(
            replace_nan_with_null(rows), candidates, get_dedup_columns(rows, spec)
        )
        if candidates
        else ()
    )
    return spec.time_columns if inferred is None else inferred


def resolve_time_columns(
    model: Model, staged: Tables, overrides: TimeColumns | None = None
) -> TimeColumns:
    """Return the time columns of every staged table, inferring them for tables not in `overrides`."""
    overrides = overrides or {}
    specs_to_infer = {
        spec.name: spec
        for spec in model
        if spec.name in staged and spec.name not in overrides
    }
    return {
        **overrides,
        **map_concurrently(
            lambda name: vote_on_times(staged[name], specs_to_infer[name]),
            specs_to_infer,
        ),
    }


def conform_table(
    rows: DataFrame,
    spec: TableSpec,
    key_maps: KeyMaps,
    times: Sequence[str],
    *,
    run_by_run: bool = False,
    first_run_wins: bool = False,
    stored: DataFrame | None = None,
    mostly_stored: bool = False,
    any_partitioning: bool = False,
) -> DataFrame:
    """Apply all six steps to one table, preserving the `row_no` of each remaining row.

    With `run_by_run`, each `run_no` is conformed independently, using only the ids known as of that run.
    With `first_run_wins`, each load key keeps only its rows from the earliest run that still has any
    after filtering. Rows whose load key already exists in `stored` are excluded.

    Steps are reordered where that can't change the result. Ids are packed and timestamps parsed before
    the first join to reduce shuffle size. Text cleaning is the most expensive, so it runs after incomplete
    rows are dropped. Exact duplicates are treated identically by every step, so a table without a dedup
    key is deduplicated only at the end. Already loaded rows, which make up most of a full snapshot, are
    dropped as soon as their load key is known, before their other ids are looked up. If a large table is
    `mostly_stored`, those rows are prefiltered by key alone, so almost none of them are shuffled.

    A downstream join on the key can reuse the deduplication shuffle. Callers that only write the result
    can skip that shuffle with `any_partitioning`: duplicates that share an id are then dropped within the
    partitions produced by that id's lookup. Only rows with hot ids are spread out and shuffled again.
    """
    dedup_columns = [*([RUN_NO] if run_by_run else []), *get_dedup_columns(rows, spec)]
    leading_key = spec.load_key[0]
    duplicates_share_id = (
        leading_key in spec.id_columns
        and leading_key in dedup_columns
        and leading_key not in spec.defaults
    )
    use_prefilter = (
        mostly_stored
        and stored is not None
        and duplicates_share_id
        and _should_prefilter(rows)
    )
    rows = replace_nan_with_null(pack_ids(rows.drop(EXPORT_DATE), spec.id_columns))
    key_maps = {name: pack_ids(key_maps[name], [HASHED_ID]) for name in spec.id_columns}
    needs_final_dedup = not spec.dedup_key or cleaning_can_create_duplicates(rows, spec)
    is_keyed_by_id = dedup_columns == [spec.own_id]
    lookup_ids = spec.foreign_keys if is_keyed_by_id else spec.id_columns
    key_ids = [name for name in lookup_ids if name in dedup_columns]
    non_key_ids = [name for name in lookup_ids if name not in dedup_columns]
    hot_keys = find_hot_keys_if_large(rows, *lookup_ids)

    def remap_ids(
        rows: DataFrame, id_columns: Iterable[str], maps: KeyMaps = key_maps
    ) -> DataFrame:
        selected_maps = {
            name: avoid_broadcast_unless_tiny(maps[name]) for name in id_columns
        }
        return remap_keys(rows, selected_maps, hot=hot_keys, as_of_run=run_by_run)

    if (
        stored is not None
        and len(spec.load_key) == 1
        and leading_key in spec.id_columns
    ):
        key_map = key_maps[leading_key]
        loaded_ids = stored.select(col(leading_key).alias(SURROGATE_ID))
        stored = None
        if use_prefilter:
            key_maps[leading_key] = materialize_as_parquet(
                filter_by_bitmap(key_map, loaded_ids, SURROGATE_ID, listed=False)
            )
            rows = prefilter_by_values(
                rows,
                key_maps[leading_key].select(col(HASHED_ID).alias(leading_key)),
                leading_key,
            )
        else:
            key_maps[leading_key] = new_rows(
                key_map,
                avoid_broadcast_unless_tiny(loaded_ids),
                [SURROGATE_ID],
                nulls_match=False,
            )
    filter_stored_early, stored_bitmap = (
        stored is not None
        and dedup_columns == list(spec.load_key)
        and not needs_final_dedup,
        None,
    )
    if use_prefilter and filter_stored_early:
        stored_bitmap, stored, filter_stored_early = (
            Bitmap(stored, leading_key, within=dedup_columns[1:]),
            None,
            False,
        )
        new_keys = drop_incomplete(
            remap_ids(rows.select(ROW_NO, *cols(dedup_columns)), key_ids), key_ids
        )
        new_keys = stored_bitmap.filter(new_keys, listed=False).select(
            ROW_NO, col(leading_key).alias(SURROGATE_ID)
        )
        new_keys = materialize_as_parquet(new_keys)
        rows = filter_by_bitmap(rows, new_keys, ROW_NO)
        key_maps[leading_key] = filter_by_bitmap(
            key_maps[leading_key], new_keys, SURROGATE_ID
        )

    def deduplicate(rows: DataFrame, *partition_columns: str) -> DataFrame:
        # Equal rows can still differ: a null may be a missing value in one and an unexported column in the other.
        if spec.dedup_key or ABSENT_COLUMNS in rows.columns:
            rows = keep_first(rows, [*partition_columns, *dedup_columns])
        return (
            rows if stored_bitmap is None else stored_bitmap.filter(rows, listed=False)
        )

    def finalize(rows: DataFrame, *partition_columns: str) -> DataFrame:
        rows = drop_incomplete(fill_defaults(rows, spec.defaults)).drop(ABSENT_COLUMNS)
        cleanable_columns = get_cleanable_columns(rows, spec)
        rows = clean_columns(
            drop_invalid_timestamps(
                rows, [name for name in cleanable_columns if name in times]
            ),
            cleanable_columns,
            times,
        )
        rows = (
            keep_first(rows, [*partition_columns, *dedup_columns])
            if needs_final_dedup
            else rows
        )
        rows = (
            _filter_to_earliest_runs(rows, spec, partition_columns)
            if first_run_wins
            else rows
        )
        return rows.drop(PARTITION_KEY)

    def conform_within_partitions(rows: DataFrame) -> DataFrame:
        # A later lookup repartitions the rows, so it can be deferred only if no grouping follows it.
        deferred_ids = [] if needs_final_dedup or first_run_wins else non_key_ids
        rows = remap_ids(
            rows,
            [name for name in lookup_ids if name not in (leading_key, *deferred_ids)],
        )
        rows = remap_and_partition(
            rows,
            leading_key,
            avoid_broadcast_unless_tiny(key_maps[leading_key]),
            as_of_run=run_by_run,
        )
        return finalize(
            remap_ids(deduplicate(rows, PARTITION_KEY), deferred_ids), PARTITION_KEY
        )

    early_parse_columns = (
        set(times)
        .intersection(get_cleanable_columns(rows, spec))
        .difference(dedup_columns, spec.defaults)
    )
    rows = clean_columns(rows, sorted(early_parse_columns), times)
    if is_keyed_by_id:
        rows = finalize(
            remap_ids(
                _deduplicate_and_remap_id(rows, spec.own_id, key_maps[spec.own_id]),
                lookup_ids,
            )
        )
    elif filter_stored_early:
        rows, stored = (
            finalize(
                remap_ids(
                    deduplicate_new_rows(
                        remap_ids(rows, key_ids), stored, dedup_columns
                    ),
                    non_key_ids,
                )
            ),
            None,
        )
    elif (
        not (any_partitioning and duplicates_share_id) or ABSENT_COLUMNS in rows.columns
    ):
        rows = finalize(deduplicate(remap_ids(rows, lookup_ids)))
    elif hot_ids := hot_keys.get((leading_key,)):
        is_hot = is_hot_key([col(leading_key)], hot_ids)
        hot_maps = {
            **key_maps,
            leading_key: key_maps[leading_key].filter(
                is_hot_key([col(HASHED_ID)], hot_ids)
            ),
        }
        hot_rows = finalize(
            deduplicate(remap_ids(rows.filter(is_hot), lookup_ids, hot_maps))
        )
        rows = conform_within_partitions(rows.filter(~is_hot)).unionByName(hot_rows)
    else:
        rows = conform_within_partitions(rows)
    return (
        rows
        if stored is None
        else new_rows(
            rows, avoid_broadcast_unless_tiny(stored), spec.load_key, nulls_match=False
        )
    )


def conform_tables(
    model: Model, staged: Tables, key_maps: KeyMaps, times: TimeColumns | None = None
) -> dict[str, DataFrame]:
    """Conform all staged tables. A row whose parent was dropped is kept if the parent's id has a surrogate key."""
    times, specs = resolve_time_columns(model, staged, times), {
        spec.name: spec for spec in model
    }
    return map_concurrently(
        lambda name: conform_table(staged[name], specs[name], key_maps, times[name]),
        staged,
    )


def prune_key_maps(
    model: Model,
    staged: Tables,
    key_maps: KeyMaps,
    times: TimeColumns,
    stored: Tables | None = None,
) -> dict[str, DataFrame]:
    """Return the key maps without the parents that conforming drops, cascading through all levels.

    Conforming with the pruned maps guarantees referential integrity without an extra join on the
    large child tables. Parents that already exist in `stored` are kept.
    """
    key_maps, stored = dict(key_maps), stored or {}
    foreign_keys = {name for spec in model for name in spec.foreign_keys}

    def prune_key_map(spec: TableSpec) -> DataFrame:
        key_map = key_maps[spec.own_id]
        parent_dfs = [stored[spec.name]] if spec.name in stored else []
        if spec.name in staged:
            parent_dfs.append(
                conform_table(staged[spec.name], spec, key_maps, times[spec.name])
            )
        if not parent_dfs:
            return key_map.limit(0)
        valid_ids = union_by_name(
            df.select(col(spec.own_id).alias(SURROGATE_ID)) for df in parent_dfs
        )
        return materialize(
            filter_existing_rows(key_map, valid_ids, [SURROGATE_ID], nulls_match=False)
        )

    for level_specs in _group_by_dependency_level(model):
        parent_specs = [spec for spec in level_specs if spec.own_id in foreign_keys]
        key_maps |= {
            spec.own_id: pruned_map
            for spec, pruned_map in map_concurrently(
                prune_key_map, parent_specs
            ).items()
        }
    return key_maps


def _should_prefilter(rows: DataFrame) -> bool:
    return isinstance(
        rows.schema[ROW_NO].dataType, IntegralType
    ) and not is_broadcastable(rows)


def _deduplicate_and_remap_id(
    rows: DataFrame, id_column: str, key_map: DataFrame
) -> DataFrame:
    """Keep the first row for each id found in the key map, and replace the id with its surrogate key."""
    deduped_df = keep_first(
        rows,
        [id_column],
        lookup=key_map.select(col(HASHED_ID).alias(id_column), SURROGATE_ID),
    )
    return (
        deduped_df.dropna(subset=SURROGATE_ID)
        .withColumn(id_column, col(SURROGATE_ID))
        .drop(SURROGATE_ID)
    )


def _filter_to_earliest_runs(
    rows: DataFrame, spec: TableSpec, partition_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows from each load key's earliest run. Assumes no hot keys if `partition_columns` is non-empty."""
    group_keys = [*partition_columns, *spec.load_key]
    if spec.load_key == spec.dedup_key:
        return keep_first(rows, group_keys, RUN_NO)
    if partition_columns:
        with_earliest_run = rows.withColumn(
            "_earliest", F.min(RUN_NO).over(Window.partitionBy(*cols(group_keys)))
        )
    else:
        rows = materialize(rows)
        earliest_runs = rows.groupBy(cols(group_keys)).agg(
            F.min(RUN_NO).alias("_earliest")
        )
        with_earliest_run = join_on_keys(
            rows,
            earliest_runs,
            group_keys,
            "inner",
            hot=find_hot_keys(rows, group_keys),
        )
    return with_earliest_run.filter(F.col(RUN_NO) <= F.col("_earliest")).drop(
        "_earliest"
    )


def _group_by_dependency_level(model: Model) -> list[list[TableSpec]]:
    """Group the tables by their depth in the foreign key hierarchy, parents first."""
    owner_specs = get_id_owner_tables(model)
    depths = {}
    for spec in model:
        depths[spec] = max(
            (depths[owner_specs[name]] + 1 for name in spec.foreign_keys), default=0
        )
    return [
        [spec for spec in model if depths[spec] == level]
        for level in sorted(set(depths.values()))
    ]
