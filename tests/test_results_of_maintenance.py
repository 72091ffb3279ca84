"""Compare maintenance jobs that have no SQL equivalent against a pure Python reference implementation."""

from martwright.marketplace import MARKETPLACE, SELLERS
from martwright.queries import maintenance
from martwright.queries.inputs import GO_LIVE
from tests import brute_force
from tests.support import assert_rows_equal


def is_initial(record: brute_force.Record) -> bool:
    return record.file["export_date"] < GO_LIVE


def infer_added_column_types(
    batch: list[brute_force.Record], known_types: dict[str, str]
) -> dict[str, str]:
    types = {}
    for name in {name for record in batch for name in record.values}.difference(
        known_types
    ):
        values = {
            record.values.get(name) for record in batch if record.surplus <= 0
        } - {None}
        candidate_types = (
            ["string"]
            if name.endswith("_at")
            else ["bigint"] * bool(values) + ["double", "boolean", "string"]
        )
        types[name] = next(
            dtype
            for dtype in candidate_types
            if all(brute_force.matches_type(value, dtype) for value in values)
        )
    return types


def test_compaction_preserves_rows_and_writes_one_file_per_table(spark, sample_dir):
    reference = brute_force.Warehouse()
    for spec in MARKETPLACE:
        reference.load(spec, brute_force.read_raw_records(sample_dir, spec))
    actual = maintenance.compact_warehouse(spark, sample_dir).collect()
    assert_rows_equal([row[:3] for row in actual], reference.totals())
    assert all(
        row.files_before > row.files_after == 1 and row.bytes_after for row in actual
    )


def test_schema_evolution_matches_columns_by_name(spark, sample_dir):
    reference, expected = brute_force.Warehouse(), []
    types = {spec: brute_force.declared_types(spec) for spec in MARKETPLACE}
    appended_rows = {}
    for run_no in (1, 2):
        for spec in MARKETPLACE:
            records = brute_force.records(sample_dir, spec, "drifting_files")
            batch = [
                record for record in records if is_initial(record) == (run_no == 1)
            ]
            types[spec] |= infer_added_column_types(batch, types[spec])
            staged = (
                brute_force.read_raw_records(sample_dir, spec)
                if spec is SELLERS
                else brute_force.cast_records(batch, types[spec])
            )
            count_before = len(reference.tables[spec.name])
            reference.load(spec, staged, types[spec], vote=False)
            appended_rows[spec.name, run_no] = reference.tables[spec.name][
                count_before:
            ]
    for (source, run_no), rows in appended_rows.items():
        for name, dtype in reference.types[source].items():
            values = [row.get(name) for row in rows]
            expected.append(
                (
                    source,
                    name,
                    run_no,
                    dtype,
                    len(rows),
                    values.count(None),
                    brute_force.value_sum(values),
                )
            )
    assert sum(map(len, types.values())) > sum(len(spec.schema) for spec in MARKETPLACE)
    assert_rows_equal(maintenance.evolve_warehouse_schema(spark, sample_dir), expected)
