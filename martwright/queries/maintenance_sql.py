"""DuckDB reference queries for the `maintenance` jobs that read from tables and don't report file stats."""

from martwright.marketplace import MARKETPLACE
from martwright.model import TableSpec
from martwright.queries.common_sql import conformed, ids, key_maps, listed, union
from martwright.queries.maintenance import FAULTY_FROM, FAULTY_UNTIL

_RUNS = (1, 2, 3)
_RUN_NO = f"(1 + (export_date >= '{FAULTY_FROM}')::INT + (export_date >= '{FAULTY_UNTIL}')::INT)"
_KEY_MAP_CTES = listed(
    key_maps(f"run_{run_no}", f"{_RUN_NO} <= {run_no}", f"min(({_RUN_NO}, row_no))")
    for run_no in _RUNS
)


def _build_retraction_query(spec: TableSpec) -> str:
    runs_sql = union(
        f"SELECT *, {run_no} AS run_no FROM {conformed(spec, f'{_RUN_NO} = {run_no}', maps=f'run_{run_no}')}"
        for run_no in _RUNS
    )
    return f"""(
    SELECT '{spec.name}' AS source_name, row_no, run_no, max(run_no) OVER same_key = 2 AS restored, {ids(spec)}
    FROM ({runs_sql})
    WINDOW same_key AS (PARTITION BY {listed(spec.load_key)})
    QUALIFY run_no = max(nullif(run_no, 2)) OVER same_key)"""


RETRACT_DELIVERY = f"WITH {_KEY_MAP_CTES}\n" + union(
    map(_build_retraction_query, MARKETPLACE)
)
