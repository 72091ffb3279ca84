"""Tests for conforming and loading data, using a small shop model of customers, orders and payments."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from martwright.model import TableSpec, get_id_owner_tables
from martwright.plans import maintenance
from martwright.plans.audit import validate_referential_integrity
from martwright.plans.key_maps import StaleKeyMapsError
from martwright.plans.load import Warehouse
from martwright.plans.refresh import refresh
from martwright.plans.stage import Sources
from martwright.sources.parquet_tables import ParquetTable
from tests.support import assert_rows_equal, write_files


def texts(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


CUSTOMERS = TableSpec(
    "customers",
    texts("customer", "person", "city"),
    ("customer",),
    ("customer",),
    "customer",
    withheld=("person",),
)
ORDERS = TableSpec(
    "orders",
    texts("order", "customer", "placed"),
    ("order",),
    ("order", "customer"),
    "order",
    ("customer",),
)
PAYMENTS = TableSpec(
    "payments",
    texts("order", "pay.type"),
    ("order",),
    foreign_keys=("order",),
    identity="payment",
)
SHOP_MODEL = (CUSTOMERS, ORDERS, PAYMENTS)
SAMPLE_TIMESTAMP = "3/7/2024 9:05"


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse.in_folder(SHOP_MODEL, folder)


@pytest.fixture
def delivery(spark):
    def build_batch(**rows_by_table: list[tuple]) -> dict:
        return {
            spec.name: spark.createDataFrame(
                [(row_no, *row) for row_no, row in enumerate(rows_by_table[spec.name])],
                StructType([*StructType.fromDDL("row_no long"), *spec.schema]),
            ).coalesce(1)
            for spec in SHOP_MODEL
            if spec.name in rows_by_table
        }

    return build_batch


def test_transformation_order_determines_which_rows_are_loaded(warehouse, delivery):
    customers = [
        ("gap", "p", None),
        ("gap", "p", "complete"),
        ("no person", None, "x"),
        ("ok", "p", " new  TOWN"),
    ]
    orders = [
        ("a", "ok", SAMPLE_TIMESTAMP),
        ("a", "gap", SAMPLE_TIMESTAMP),
        ("b", "unknown", SAMPLE_TIMESTAMP),
        ("c", "ok", "junk"),
    ]
    payments = [("a", "cash"), ("a", " CASH"), ("c", "cash"), ("unknown", "cash")]
    warehouse.load(delivery(customers=customers, orders=orders, payments=payments), 1)

    loaded_tables = warehouse.read()
    assert_rows_equal(loaded_tables["customers"], [(3, 2, "New Town", 1)])
    assert_rows_equal(
        loaded_tables["orders"].select("order", "customer"), [(0, 2), (0, 0)]
    )
    assert_rows_equal(
        loaded_tables["payments"].drop("payment"),
        [(0, 0, "Cash", 1), (2, 2, "Cash", 1)],
    )
    with pytest.raises(ValueError, match=r"orders.customer \(1\)"):
        validate_referential_integrity(SHOP_MODEL, loaded_tables)


def test_strict_loads_accept_parents_from_earlier_runs(warehouse, delivery):
    warehouse.load(
        delivery(customers=[("gap", "p", None), ("ok", "p", "x")]), 1, strict=True
    )
    second_batch = delivery(
        orders=[("a", "gap", SAMPLE_TIMESTAMP), ("b", "ok", SAMPLE_TIMESTAMP)],
        payments=[("a", "cash"), ("b", "card")],
    )
    warehouse.load(second_batch, 2, strict=True)
    validate_referential_integrity(SHOP_MODEL, warehouse.read())
    assert warehouse.row_counts() == {"customers": 1, "orders": 1, "payments": 1}


def test_surrogate_keys_are_stable_when_snapshot_is_reordered(warehouse, delivery):
    warehouse.load(delivery(customers=[("a", "p", "a"), ("b", "p", "b")]), 1)
    warehouse.load(
        delivery(customers=[("c", "p", "c"), ("a", "p", "moved"), ("b", "p", "b")]), 2
    )
    assert_rows_equal(
        warehouse.read()["customers"].drop("row_no"),
        [(0, "A", 1), (1, "B", 1), (2, "C", 2)],
    )


def test_additional_payments_for_existing_order_require_upsert(warehouse, delivery):
    warehouse.load(
        delivery(
            customers=[("c", "p", "x")],
            orders=[("a", "c", SAMPLE_TIMESTAMP)],
            payments=[("a", "cash")],
        ),
        1,
    )
    payments_batch = delivery(payments=[("a", "card"), ("a", "voucher")])
    warehouse.load(payments_batch, 2)
    assert_rows_equal(
        warehouse.read()["payments"].select("payment", "run_no"), [(1, 1)]
    )
    warehouse.load(payments_batch, 3, upsert=True)
    run_no_by_payment = dict(
        warehouse.read()["payments"].select("payment", "run_no").collect()
    )
    assert list(run_no_by_payment.values()) == [3, 3] and min(run_no_by_payment) > 1


def test_existing_timestamp_column_type_is_not_reinferred(warehouse, delivery):
    warehouse.load(
        delivery(customers=[("c", "p", "x")], orders=[("a", "c", SAMPLE_TIMESTAMP)]), 1
    )
    warehouse.load(
        delivery(
            orders=[
                ("b", "c", "2024-03-07"),
                ("c", "c", "2024-03-08"),
                ("d", "c", SAMPLE_TIMESTAMP),
            ]
        ),
        2,
    )
    orders_df = warehouse.read()["orders"]
    assert dict(orders_df.dtypes)["placed"] == "timestamp_ntz"
    assert_rows_equal(orders_df.select("order"), [(0,), (3,)])


def test_failed_parent_write_blocks_child_commits_and_retry_completes_load(
    warehouse, delivery, monkeypatch
):
    batch = delivery(
        customers=[("c", "p", "x")],
        orders=[("a", "c", SAMPLE_TIMESTAMP)],
        payments=[("a", "cash")],
    )
    original_write = ParquetTable._write

    def fail_after_orders_write(table, *args, **kwargs):
        result = original_write(table, *args, **kwargs)
        if table.path.endswith("/orders"):
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_write", fail_after_orders_write)
        warehouse.load(batch, 1)
    assert warehouse.row_counts() == {"customers": 1, "orders": 0, "payments": 0}
    warehouse.load(batch, 1)
    assert warehouse.row_counts() == {"customers": 1, "orders": 1, "payments": 1}


def test_backfill_resolves_parents_as_of_each_run(warehouse, delivery):
    batch = delivery(
        customers=[("x", "p", "x"), ("c", "p", "x")],
        orders=[("a", "c", SAMPLE_TIMESTAMP)] * 3,
    )
    export_date = expr("DATE '2024-03-01' + int(row_no)")
    warehouse.catch_up(
        {name: df.withColumn("export_date", export_date) for name, df in batch.items()}
    )
    assert_rows_equal(
        warehouse.read()["orders"].select("order", "customer", "run_no"),
        [(0, 1, 20240302)],
    )


@pytest.mark.parametrize("delta", [False, True])
def test_incremental_load_matches_parents_and_rows_from_earlier_runs(
    warehouse, delivery, delta
):
    customers = [("x", "p", "x"), ("c", "p", "x")]
    orders = [("a", "c", SAMPLE_TIMESTAMP), ("b", "c", SAMPLE_TIMESTAMP)]
    warehouse.load(
        delivery(customers=customers, orders=orders, payments=[("a", "cash")]),
        1,
        delta=delta,
    )
    incremental_batch = delivery(
        orders=[("new", "c", SAMPLE_TIMESTAMP), ("a", "x", SAMPLE_TIMESTAMP)],
        payments=[("a", "x"), ("b", "x"), ("new", "x")],
    )
    warehouse.load(incremental_batch, 2, delta=delta)
    loaded_tables = warehouse.read()
    assert_rows_equal(
        loaded_tables["orders"].select("order", "customer", "run_no"),
        [(0, 1, 1), (1, 1, 1), (2, 1, 2)],
    )
    assert_rows_equal(
        loaded_tables["payments"].select("order", "run_no"), [(0, 1), (1, 2), (2, 2)]
    )


def test_preview_counts_changes_without_writing(warehouse, delivery, tmp_path):
    warehouse.load(
        delivery(
            customers=[("same", "p", "x"), ("moved", "p", "x"), ("absent", "p", "x")]
        ),
        1,
    )
    files_before = set(tmp_path.rglob("*"))
    customers = [
        ("same", "other person", " X "),
        ("moved", "p", "y"),
        ("new", "p", "x"),
        ("gap", "p", None),
    ]
    changes_df = warehouse.preview(
        delivery(
            customers=customers,
            orders=[("a", "new", SAMPLE_TIMESTAMP), ("a", "absent", SAMPLE_TIMESTAMP)],
        )
    )
    assert_rows_equal(
        changes_df, [("customers", 1, 1, 1, 1, 1), ("orders", 1, 0, 0, 2, 0)]
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_invalid_models_are_rejected():
    with pytest.raises(ValueError, match="town"):
        replace(CUSTOMERS, defaults={"town": "N/A"})
    with pytest.raises(ValueError, match="before orders"):
        get_id_owner_tables([ORDERS, CUSTOMERS])


def test_retract_restores_replaced_rows_but_fails_after_compaction(warehouse, delivery):
    for run_no, names in enumerate(["abc", "bcd", "c"], 1):
        warehouse.load(
            delivery(customers=[(name, "p", name) for name in names]),
            run_no,
            upsert=True,
        )
    for _ in range(2):
        maintenance.retract(warehouse, 2)
        assert_rows_equal(
            warehouse.read()["customers"].select("city", "run_no"),
            [("A", 1), ("B", 1), ("C", 3)],
        )
    assert maintenance.compact(warehouse)["customers"].files_after == 1
    with pytest.raises(ValueError, match="merged with others"):
        maintenance.retract(warehouse, 3)


def test_surrogate_key_sequence_continues_after_key_map_recovery_with_gaps(
    warehouse, delivery
):
    first_batch = delivery(
        customers=[("dropped", "p", None), (None, "p", "x"), ("b", "p", "y")]
    )
    warehouse.load(first_batch, 1)
    key_map = warehouse.keys.folder.table("customer")
    key_map.replace(key_map.read().limit(0))
    with pytest.raises(StaleKeyMapsError, match="customer"):
        warehouse.load(first_batch, 2)
    with pytest.raises(ValueError, match="twice"):
        maintenance.recover_key_maps(
            warehouse, delivery(customers=[("same", "p", "x")] * 3)
        )
    assert maintenance.recover_key_maps(warehouse, first_batch) == {
        "customer": 2,
        "order": 0,
    }
    warehouse.load(delivery(customers=[("c", "p", "z"), ("b", "p", "y")]), 2)
    assert_rows_equal(key_map.read(), [(1, None, 1), (2, "b", 1), (3, "c", 2)])


def test_schema_evolution_handles_added_dropped_and_reordered_columns(tmp_path, folder):
    # The exports are synthetic test data.
    exports = [
        {
            "1.csv": "customer,person,city\na,p,rio\n",
            "2.csv": "age,city,person,customer\n30,lima,p,b\n,gap,p,c\n",
        },
        {
            "3.csv": f"customer,age,seen_at,vip\nd,41,{SAMPLE_TIMESTAMP},TRUE\ne,4.5,{SAMPLE_TIMESTAMP},false\nf,5,never,false\n"
        },
    ]
    warehouse = Warehouse.in_folder(
        [replace(CUSTOMERS, file_format="csv")], folder / "warehouse"
    )
    for run_no, files in enumerate(exports, 1):
        write_files(tmp_path / f"{run_no}/customers", files)
        sources = Sources(f"{tmp_path}/{run_no}", evolving=True)
        refresh(
            sources, folder / "staging", folder.table("quarantine"), warehouse, run_no
        )
    assert_rows_equal(
        warehouse.read()["customers"].select(
            "customer", "city", "age", "seen_at", "vip"
        ),
        [
            (0, "Rio", None, None, None),
            (1, "Lima", 30, None, None),
            (3, None, 41, datetime(2024, 3, 7, 9, 5), True),
        ],
    )
    assert_rows_equal(
        folder.table("quarantine").read().select("record_no", "column_name"),
        [(2, "age")],
    )
