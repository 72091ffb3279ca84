"""CLI tests using a landing directory of single-file exports. The malformed zip prefix is synthetic."""

import json

import pytest

from martwright import cli
from martwright.marketplace import CUSTOMERS, MARKETPLACE, PRODUCTS, SELLERS
from martwright.plans.key_maps import StaleKeyMapsError
from martwright.plans.load import Warehouse
from martwright.plans.stage import MissingExportsError
from martwright.sources.databases import embedded_database
from martwright.sources.sql_tables import Database
from tests.support import assert_rows_equal, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command with temp directories for the given options and parses its report."""
    write_files(
        tmp_path / "landing",
        {
            "CUSTOMERS.csv": ",".join(CUSTOMERS.schema.names)
            + "\nc1,p1,01037,são paulo,SP\nc2,p2,3x,rio,RJ\n",
            "PRODUCTS.json": json.dumps(
                [dict(zip(PRODUCTS.schema.names, ["p", None, 1, None, 1, 2, 3]))]
            ),
        },
    )
    spark.createDataFrame([("s", 1037, None, "sp")], SELLERS.schema).write.parquet(
        str(tmp_path / "source/sellers")
    )

    def run_command(command: str, *dir_options: str) -> dict:
        if "landing" in dir_options and "--optional" not in command:
            command += " --optional geolocation orders order_items order_payments order_reviews"
        cli.main(
            [
                *command.split(),
                *[
                    f"--{name}={tmp_path / name}"
                    for name in ("staging", "state", *dir_options)
                ],
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_refresh_is_idempotent_for_single_file_exports(run, folder):
    for run_no in (1, 2):
        report = run(f"refresh --run-no={run_no}", "landing", "source", "warehouse")
        assert report["customers"] == {
            "staged_rows": 1,
            "rows_before": run_no - 1,
            "rows_after": 1,
        }

    tables = Warehouse.in_folder(MARKETPLACE, folder / "warehouse").read()
    assert_rows_equal(
        tables["customers"].drop("row_no"), [(0, 1037, "São Paulo", "Sp", 1)]
    )
    assert_rows_equal(
        tables["products"].drop("row_no"), [(0, "N/A", 1, 0.0, 1.0, 2.0, 3.0, 1)]
    )
    assert_rows_equal(tables["sellers"].drop("row_no"), [(0, 1037, "N/A", "Sp", 1)])
    assert dict(tables["orders"].dtypes)["purchased_at"] == "timestamp_ntz"
    quarantine_df = (folder / "state").table("quarantine").read()
    assert_rows_equal(
        quarantine_df.select("source_name", "record_no", "fault"),
        [("customers", 2, "bad_number")],
    )


def test_stage_preview_and_load_run_separately(run):
    assert (
        run("stage --infer-types --single-line", "landing", "source")["customers"] == 2
    )
    assert run("preview", "warehouse")["customers"]["new_rows"] == 2
    report = run("load --run-no=1 --upsert --strict", "warehouse")
    assert report["customers"] == {"staged_rows": 2, "rows_before": 0, "rows_after": 2}
    assert run("preview", "warehouse")["customers"]["unchanged_keys"] == 2


def test_stage_rejects_missing_exports_and_unordered_database_tables(spark, run):
    with pytest.raises(
        MissingExportsError,
        match="of orders, order_items, order_payments, order_reviews$",
    ):
        run("stage --optional geolocation", "landing", "source")
    with embedded_database(spark) as connection, pytest.raises(
        ValueError, match="--source-order"
    ):
        Database(spark, connection).table(SELLERS.name).create(SELLERS.schema)
        run(f"stage --source={connection.url}", "landing")


def test_stale_key_maps_block_load_until_recovered(run, folder):
    run("refresh --run-no=1", "landing", "source", "warehouse")
    key_map = (folder / "state/key_maps").table("customer_id")
    key_map.replace(key_map.read().limit(0))
    with pytest.raises(StaleKeyMapsError, match="customer_id"):
        run("load --run-no=2", "warehouse")
    assert run("recover-keys", "warehouse")["customer_id"] == 1
    assert run("compact", "warehouse")["tables"]["customers"]["files_after"] == 1


def test_source_order_column_sets_row_numbers(spark, run, folder):
    sellers = [("s", 1, "late", "sp", 9), ("s", 1, "early", "sp", 2)]
    spark.createDataFrame(sellers, [*SELLERS.schema.names, "no"]).write.parquet(
        f"{folder.path}/ordered/sellers"
    )
    run(f"stage --source={folder.path}/ordered --source-order=no", "landing")
    staged_df = (folder / "staging").table("sellers").read()
    assert_rows_equal(
        staged_df.select("row_no", "seller_city"), [(9, "late"), (2, "early")]
    )
