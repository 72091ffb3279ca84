"""Compare every built-in query that is expressible in SQL against its reference SQL, run in DuckDB."""

import importlib
import pkgutil

import pytest

from martwright import queries
from tests.result_shapes import validate_and_collect
from tests.support import assert_rows_equal, run_sql


def _discover_query_pairs() -> list:
    """Pair each SQL constant in `<topic>_sql` with the function of the same name in `<topic>`."""
    pairs = []
    for module in pkgutil.iter_modules(queries.__path__):
        if module.name.endswith("_sql") and module.name != "common_sql":
            sql_members = vars(
                importlib.import_module(f"{queries.__name__}.{module.name}")
            )
            query_members = vars(
                importlib.import_module(
                    f"{queries.__name__}.{module.name.removesuffix('_sql')}"
                )
            )
            pairs += [
                pytest.param(query, sql_members[name.upper()], id=name)
                for name, query in query_members.items()
                if callable(query)
                and not name.startswith("_")
                and "SELECT" in str(sql_members.get(name.upper()))
            ]
    return pairs


def test_discovers_query_pairs():
    assert len(_discover_query_pairs()) >= 60


@pytest.mark.parametrize(("run", "statement"), _discover_query_pairs())
def test_result_matches_sql(spark, data_dir, run, statement):
    result_df = run(spark, data_dir)
    expected = run_sql(data_dir, statement)
    assert result_df.columns == expected.columns
    assert_rows_equal(
        validate_and_collect(run.__name__, result_df), expected.fetchall()
    )
