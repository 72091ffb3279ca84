"""Suggested repairs for rows that the transform drops."""

from pyspark.sql import DataFrame, SparkSession

from martwright.marketplace import MARKETPLACE
from martwright.model import get_id_owner_tables
from martwright.operators.repairs import suggest_parents, suggest_timestamps
from martwright.operators.shaping import union_by_name, union_with_source_label
from martwright.queries.inputs import read_all_raw
from martwright.runtime import map_concurrently


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every orphaned customer, order, product or seller foreign key with its likely parent id."""
    tables = read_all_raw(spark, data_dir)
    parent_specs = get_id_owner_tables(MARKETPLACE)

    def suggest_repairs(id_column: str) -> DataFrame:
        child_dfs = [
            tables[spec.name].select(id_column)
            for spec in MARKETPLACE
            if id_column in spec.foreign_keys
        ]
        return suggest_parents(
            union_by_name(child_dfs), tables[parent_specs[id_column].name], id_column
        )

    foreign_keys = sorted({name for spec in MARKETPLACE for name in spec.foreign_keys})
    return union_with_source_label(
        map_concurrently(suggest_repairs, foreign_keys), "id_column"
    )


def repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid timestamp value, with a suggested timestamp if it parses in another format."""
    tables = read_all_raw(spark, data_dir)
    specs_with_timestamps = [spec for spec in MARKETPLACE if spec.time_columns]
    return union_with_source_label(
        {
            spec.name: suggest_timestamps(tables[spec.name], spec.time_columns)
            for spec in specs_with_timestamps
        }
    )
