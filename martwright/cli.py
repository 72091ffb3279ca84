"""Command-line interface. Run with `python -m martwright <command> ...` or through `spark-submit`.

Each command prints a JSON report and is safe to rerun after a failure.
"""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.columns import ROW_NO
from martwright.marketplace import MARKETPLACE
from martwright.model import get_id_owner_tables
from martwright.operators.shaping import require_columns
from martwright.plans import maintenance
from martwright.plans.conform import TimeColumns, get_declared_time_columns
from martwright.plans.key_maps import KeyStore
from martwright.plans.load import Warehouse
from martwright.plans.refresh import TableReport, load_staged, refresh
from martwright.plans.stage import Sources, read_staged, stage_sources
from martwright.runtime import build_session, map_concurrently
from martwright.sources.databases import Connection
from martwright.sources.parquet_tables import Folder, ParquetTable
from martwright.sources.sql_tables import Database
from martwright.sources.tables import Zone


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    print(json.dumps(options.command(_Commands(build_session(), options)), indent=2))


class _Commands:
    """Subcommand handlers that operate on the storage locations given in the CLI options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options

    def refresh(self) -> dict:
        """Stage, conform and load the marketplace's tables."""
        stores = (
            self._sources(self._options.evolve_schema),
            self._staging(),
            self._quarantine(),
            self._warehouse(),
        )
        return _report_to_dict(
            refresh(*stores, self._options.run_no, **self._load_options())
        )

    def stage(self) -> dict:
        """Replace the staging tables by the current exports."""
        stage_sources(MARKETPLACE, self._sources(), self._staging(), self._quarantine())
        return self._staging().row_counts([spec.staging_name for spec in MARKETPLACE])

    def load(self) -> dict:
        """Conform the staging tables and load them into the warehouse."""
        return _report_to_dict(
            load_staged(
                self._staging(),
                self._warehouse(),
                self._options.run_no,
                **self._load_options(),
            )
        )

    def preview(self) -> dict:
        """Count what a load of the staging tables would add and change, without storing anything."""
        changes = self._warehouse().preview(
            read_staged(MARKETPLACE, self._staging()), times=self._times()
        )
        return {
            name: dict(zip(changes.columns[1:], counts))
            for name, *counts in changes.collect()
        }

    def compact(self) -> dict:
        """Merge the warehouse's small files, and list the folders that can be deleted."""
        warehouse = self._warehouse()
        staging = self._staging()
        report = {
            name: result._asdict()
            for name, result in maintenance.compact(warehouse).items()
        }
        key_maps = [
            table
            for table in map(
                warehouse.keys.folder.table, get_id_owner_tables(MARKETPLACE)
            )
            if table.schema()
        ]
        map_concurrently(ParquetTable.compact, key_maps)
        staging_tables = (
            [staging.table(spec.staging_name) for spec in MARKETPLACE]
            if isinstance(staging, Folder)
            else []
        )
        obsolete_folders = [
            folder
            for result in report.values()
            for folder in result.pop("obsolete_folders")
        ]
        obsolete_folders += [
            path
            for table in [*key_maps, *staging_tables, self._quarantine()]
            for path in table.obsolete_folders()
        ]
        return {"tables": report, "obsolete_folders": obsolete_folders}

    def retract(self) -> dict:
        """Take one run back out of the warehouse, restoring the rows that it replaced."""
        maintenance.retract(self._warehouse(), self._options.run_no)
        return self._warehouse().row_counts()

    def recover_keys(self) -> dict:
        """Rebuild lost or outdated key maps from the warehouse and the staging tables that it was loaded from."""
        return maintenance.recover_key_maps(
            self._warehouse(), read_staged(MARKETPLACE, self._staging())
        )

    def _sources(self, evolve_schema: bool = False) -> Sources:
        options = self._options
        tables = {
            spec.name: self._source_table(spec.name)
            for spec in MARKETPLACE
            if spec.file_format is None
        }
        read_options = {
            "infer_types": options.infer_types,
            "evolving": evolve_schema,
            "multiline": not options.single_line,
        }
        return Sources(options.landing, tables, options.optional, **read_options)

    def _source_table(self, name: str) -> DataFrame:
        source = self._zone(self._options.source)
        order_col = self._options.source_order
        if isinstance(source, Database):
            df = source.table(name).read()
            if order_col is None and ROW_NO not in df.columns:
                raise ValueError(
                    f"A database doesn't say which copy in {name} came first. Pass --source-order"
                )
        else:
            df = self._spark.read.parquet(f"{self._options.source}/{name}")
        if order_col is None:
            return df
        require_columns(df, [order_col])
        return df.withColumnRenamed(order_col, ROW_NO)

    def _staging(self) -> Zone:
        return self._zone(self._options.staging)

    def _quarantine(self) -> ParquetTable:
        return Folder(self._spark, self._options.state).table("quarantine")

    def _warehouse(self) -> Warehouse:
        key_maps = Folder(self._spark, self._options.state) / "key_maps"
        return Warehouse(
            MARKETPLACE, self._zone(self._options.warehouse), KeyStore(key_maps)
        )

    def _times(self) -> TimeColumns | None:
        return (
            None
            if self._options.vote_on_times
            else get_declared_time_columns(MARKETPLACE)
        )

    def _load_options(self) -> dict:
        return {
            "times": self._times(),
            "upsert": self._options.upsert,
            "strict": self._options.strict,
        }

    def _zone(self, location: str) -> Zone:
        if not location.startswith("jdbc:"):
            return Folder(self._spark, location)
        properties_file = self._options.jdbc_properties
        return Database(
            self._spark,
            Connection(
                location,
                json.loads(properties_file.read_text()) if properties_file else {},
            ),
        )


def _report_to_dict(report: dict[str, TableReport]) -> dict:
    return {name: counts._asdict() for name, counts in report.items()}


def _build_parser() -> argparse.ArgumentParser:
    common, extract, target, transform, run, load, evolve = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )

    add = common.add_argument
    add("--staging", required=True, help="folder or JDBC URL of the staging tables")
    add(
        "--state",
        required=True,
        help="folder for the key maps and the quarantine; keep it with the warehouse",
    )
    add(
        "--jdbc-properties",
        type=Path,
        help="JSON file of JDBC properties, such as user and password",
    )

    add = extract.add_argument
    add("--landing", required=True, help="folder of CSV and JSON exports")
    add(
        "--source",
        required=True,
        help="JDBC URL, or folder of plain Parquet, with the table `sellers`",
    )
    add(
        "--source-order",
        help="unique integer column that orders that table, if it isn't called row_no",
    )
    file_sources = [spec.name for spec in MARKETPLACE if spec.file_format]
    add(
        "--optional",
        nargs="+",
        default=(),
        choices=file_sources,
        help="sources that may have delivered no file",
    )
    add(
        "--infer-types",
        action="store_true",
        help="let the files name and type their columns",
    )
    add(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so large files are cheaper",
    )

    target.add_argument(
        "--warehouse", required=True, help="folder or JDBC URL of the final tables"
    )
    run.add_argument(
        "--run-no",
        required=True,
        type=int,
        help="stored with each row, for example 20240807",
    )
    evolve.add_argument(
        "--evolve-schema",
        action="store_true",
        help="let CSV exports gain and lose columns",
    )

    add = transform.add_argument
    add(
        "--vote-on-times",
        action="store_true",
        help="let the values decide a new table's time columns",
    )

    add = load.add_argument
    add(
        "--upsert",
        action="store_true",
        help="replace stored rows by delivered ones instead of skipping them",
    )
    add("--strict", action="store_true", help="load no row whose parent was dropped")

    parser = argparse.ArgumentParser(prog="martwright")
    subparsers = parser.add_subparsers(required=True)
    for command, parent_parsers in [
        (_Commands.refresh, [extract, target, transform, run, load, evolve]),
        (_Commands.stage, [extract]),
        (_Commands.load, [target, transform, run, load]),
        (_Commands.preview, [target, transform]),
        (_Commands.compact, [target]),
        (_Commands.retract, [target, run]),
        (_Commands.recover_keys, [target]),
    ]:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[common, *parent_parsers]
        )
        subparser.set_defaults(command=command)
    return parser
