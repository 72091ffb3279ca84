"""Tests that every built-in query handles empty source tables."""

import importlib
import inspect
import pkgutil

import pytest

from martwright import queries
from tests.result_shapes import validate_and_collect

# Queries that return rows for every table, column or column pair, even when the input is empty.
FIXED_ROW_COUNTS = {
    "approx_key_containment": 120,
    "column_profile": 47,
    "compact_warehouse": 8,
    "dangling_references": 6,
    "date_vote": 30,
    "evolve_warehouse_schema": 92,
    "preview_load": 8,
    "refresh_sql_warehouse": 8,
    "refresh_warehouse": 8,
    "refresh_with_inferred_types": 46,
    "stage_sources": 47,
    "stream_refresh_warehouse": 8,
}


def _runs() -> list:
    module_names = [
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    ]
    return [
        pytest.param(run, id=name)
        for module in modules
        if not module.__name__.endswith(("_sql", ".inputs", ".summaries"))
        for name, run in inspect.getmembers(module, inspect.isfunction)
        if run.__module__ == module.__name__ and not name.startswith("_")
    ]


@pytest.mark.parametrize("run", _runs())
def test_query_handles_empty_tables(spark, empty_dir, run):
    assert len(
        validate_and_collect(run.__name__, run(spark, empty_dir))
    ) == FIXED_ROW_COUNTS.get(run.__name__, 0)
