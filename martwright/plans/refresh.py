"""The daily job: extract, transform and load in one Spark application."""

from typing import NamedTuple

from martwright.plans.load import Warehouse, should_use_delta_load
from martwright.plans.stage import Sources, read_staged, stage_sources
from martwright.sources.tables import Table, Zone


class TableReport(NamedTuple):
    """Row counts for one table in a single run."""

    staged_rows: int
    rows_before: int
    rows_after: int

    @property
    def added_rows(self) -> int:
        return self.rows_after - self.rows_before


def refresh(
    sources: Sources,
    staging: Zone,
    quarantine: Table,
    warehouse: Warehouse,
    run_no: int,
    **options: object
) -> dict[str, TableReport]:
    """Stage all sources, conform them and load the new rows. `options` are passed to `Warehouse.load`.

    The job is idempotent, so a scheduler can safely retry it. With schema evolution, a new column
    keeps the type from the run that introduced it. Later records with values that don't match that
    type are quarantined.
    """
    stage_sources(
        warehouse.evolved_model() if sources.evolving else warehouse.model,
        sources,
        staging,
        quarantine,
    )
    return load_staged(staging, warehouse, run_no, evolving=sources.evolving, **options)


def load_staged(
    staging: Zone, warehouse: Warehouse, run_no: int, **options: object
) -> dict[str, TableReport]:
    """Run the steps of `refresh` after staging, so a scheduler can retry staging and loading separately."""
    model = warehouse.model
    staged_counts = staging.row_counts([spec.staging_name for spec in model])
    counts_before = warehouse.row_counts()
    warehouse.load(
        read_staged(model, staging),
        run_no,
        **{"delta": should_use_delta_load(staged_counts, counts_before), **options}
    )
    counts_after = warehouse.row_counts()
    return {
        spec.name: TableReport(
            staged_counts[spec.staging_name],
            counts_before[spec.name],
            counts_after[spec.name],
        )
        for spec in model
    }
