"""Compare file ingestion and daily load queries against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from martwright.marketplace import MARKETPLACE, ORDER_REVIEWS, PRODUCTS, SELLERS
from martwright.queries import databases, files, streams, warehouse
from martwright.queries.summaries import ID_COLUMNS
from tests import brute_force
from tests.support import assert_rows_equal


@pytest.fixture
def loaded(data_dir) -> brute_force.Warehouse:
    reference = brute_force.Warehouse()
    for spec in MARKETPLACE:
        reference.load(spec, brute_force.read_staged_records(data_dir, spec))
    return reference


@pytest.mark.parametrize(
    ("run", "spec"),
    [(files.csv_scan_reviews, ORDER_REVIEWS), (files.json_scan_products, PRODUCTS)],
)
def test_scan(spark, data_dir, run, spec):
    records = brute_force.read_staged_records(data_dir, spec)
    assert_rows_equal(
        run(spark, data_dir),
        [
            (file["file_no"], record_no, *values.values())
            for file, record_no, values, _ in records
        ],
    )


def test_inferred_csv_types(spark, data_dir):
    expected = []
    for spec in files.CSV_SOURCES:
        rows = [
            record.values
            for record in brute_force.records(data_dir, spec)
            if record.surplus <= 0
        ]
        for position, (name, data_type) in enumerate(
            brute_force.infer_types(data_dir, spec).items(), 1
        ):
            expected.append(
                (
                    spec.name,
                    name,
                    position,
                    data_type,
                    len(rows),
                    sum(row[name] is None for row in rows),
                )
            )
    assert_rows_equal(files.csv_infer_types(spark, data_dir), expected)


def test_malformed_csv_records(spark, data_dir):
    expected = []
    for spec in files.CSV_SOURCES:
        for record in brute_force.records(data_dir, spec):
            location = (record.file["file_no"], record.record_no, spec.name)
            if record.surplus:
                expected.append(
                    (
                        *location,
                        "too_many_fields" if record.surplus > 0 else "too_few_fields",
                        None,
                    )
                )
            elif unparseable_columns := brute_force.find_unparseable_columns(
                record, brute_force.declared_types(spec)
            ):
                expected.append((*location, "bad_number", unparseable_columns[0]))
    assert {fault for *_, fault, _ in expected} == {
        "too_many_fields",
        "too_few_fields",
        "bad_number",
    }
    assert_rows_equal(files.csv_faulty_records(spark, data_dir), expected)


def test_staging(spark, data_dir):
    expected = []
    for spec in MARKETPLACE:
        records = brute_force.read_staged_records(data_dir, spec)
        for name, data_type in brute_force.declared_types(spec).items():
            values = [record.values[name] for record in records]
            totals = len(values), values.count(None), brute_force.value_sum(values)
            expected.append((spec.name, name, data_type, *totals))
    assert_rows_equal(files.stage_sources(spark, data_dir), expected)


def test_streaming_staging(spark, data_dir):
    counts_by_file = defaultdict(lambda: [0, 0, 0])
    for spec in files.CSV_SOURCES:
        for record in brute_force.records(data_dir, spec):
            file_counts = counts_by_file[record.file["file_no"], spec.name]
            if record.surplus > 0 or brute_force.find_unparseable_columns(
                record, brute_force.declared_types(spec)
            ):
                file_counts[1] += 1
            else:
                file_counts[0] += 1
                file_counts[2] += list(record.values.values()).count(None)
    assert_rows_equal(
        streams.stream_stage_files(spark, data_dir),
        [(*key, *counts) for key, counts in counts_by_file.items()],
    )


def test_refresh(spark, data_dir, loaded):
    staged_counts = {
        spec.name: len(brute_force.read_staged_records(data_dir, spec))
        for spec in MARKETPLACE
    }
    expected = [
        (name, staged_counts[name], count, 0, count, id_sum)
        for name, count, id_sum in loaded.totals()
    ]
    assert_rows_equal(warehouse.refresh_warehouse(spark, data_dir), expected)


def test_sql_warehouse_refresh(spark, data_dir, loaded):
    identity_tables = {spec.name for spec in MARKETPLACE if spec.identity}
    expected = [
        (name, count, id_sum, count if name in identity_tables else None)
        for name, count, id_sum in loaded.totals()
    ]
    assert_rows_equal(databases.refresh_sql_warehouse(spark, data_dir), expected)


def test_sql_warehouse_refresh_on_cluster(spark, data_dir, loaded, like_a_cluster):
    identity_tables = {spec.name for spec in MARKETPLACE if spec.identity}
    expected = [
        (name, count, id_sum, count if name in identity_tables else None)
        for name, count, id_sum in loaded.totals()
    ]
    assert_rows_equal(databases.refresh_sql_warehouse(spark, data_dir), expected)


def test_refresh_with_inferred_types(spark, data_dir):
    reference = brute_force.Warehouse()
    for spec in MARKETPLACE:
        types = brute_force.infer_types(data_dir, spec)
        reference.load(
            spec, brute_force.read_staged_records(data_dir, spec, types), types
        )
    expected = [
        (table, name, data_type, len(reference.tables[table]))
        for table, types in reference.types.items()
        for name, data_type in types.items()
    ]
    assert_rows_equal(warehouse.refresh_with_inferred_types(spark, data_dir), expected)


def test_streaming_refresh_matches_daily_loads(spark, data_dir):
    reference = brute_force.Warehouse()
    reference.load(
        SELLERS, brute_force.read_staged_records(data_dir, SELLERS), vote=False
    )
    reference.load_day_by_day(
        {
            spec: brute_force.read_staged_records(data_dir, spec)
            for spec in MARKETPLACE
            if spec.file_format
        }
    )
    assert_rows_equal(
        streams.stream_refresh_warehouse(spark, data_dir), reference.totals()
    )


def test_backfill_matches_daily_loads(spark, data_dir):
    reference = brute_force.Warehouse()
    reference.load_day_by_day(
        {spec: brute_force.read_raw_records(data_dir, spec) for spec in MARKETPLACE}
    )
    expected = [
        (name, *map(row.get, ID_COLUMNS))
        for name, rows in reference.tables.items()
        for row in rows
    ]
    assert_rows_equal(
        warehouse.backfill_daily_loads(spark, data_dir).select(
            "source_name", *ID_COLUMNS
        ),
        expected,
    )
