"""Jobs that run against SQL databases.

Each job takes `open_database`, a context manager factory that yields a connection to an empty database.
The default needs no server: it uses an in-memory database in local mode and a file in the shared
directory on a cluster. If that directory isn't mounted, pass a factory that connects to a server.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from martwright.marketplace import MARKETPLACE, SELLERS
from martwright.operators.dedup import keep_first
from martwright.operators.shaping import union_with_source_label
from martwright.plans.conform import TimeColumns, resolve_time_columns
from martwright.plans.key_maps import KeyStore
from martwright.plans.load import Warehouse
from martwright.plans.refresh import refresh
from martwright.plans.stage import Sources, stage_sources
from martwright.queries.inputs import (
    earlier,
    land_files,
    later,
    read_raw,
    build_sources,
    drop_export_date,
    create_workspace,
)
from martwright.queries.summaries import id_sum
from martwright.runtime import is_local_mode, materialize
from martwright.sources.databases import Connection, embedded_database
from martwright.sources.sql_tables import Database
from martwright.sources.sqlite_tables import SqliteDatabase, SqliteFile, shared_database

DatabaseFactory = Callable[
    [SparkSession], AbstractContextManager[Connection | SqliteFile]
]


def _open_temp_database(
    spark: SparkSession,
) -> AbstractContextManager[Connection | SqliteFile]:
    """Open a temporary database accessible to all tasks in this session."""
    return embedded_database(spark) if is_local_mode(spark) else shared_database(spark)


def sql_stage_sellers(
    spark: SparkSession,
    data_dir: str,
    open_database: DatabaseFactory = _open_temp_database,
) -> DataFrame:
    """Copy the sellers from a source database to a staging database twice. The second run overwrites the first."""
    quarantine = create_workspace(spark, "staging").table("quarantine")
    with _open_databases(spark, open_database, 2) as (source_db, staging_db):
        sellers = source_db.table(SELLERS.name)
        sellers.replace(drop_export_date(read_raw(spark, data_dir, SELLERS)))
        for _ in range(2):
            stage_sources(
                [SELLERS],
                Sources(tables={SELLERS.name: sellers.read()}),
                staging_db,
                quarantine,
            )
        return materialize(staging_db.table(SELLERS.staging_name).read())


def sql_upsert_sellers(
    spark: SparkSession,
    data_dir: str,
    open_database: DatabaseFactory = _open_temp_database,
) -> DataFrame:
    """Load the initial sellers into a database table, then upsert the incremental batch in one transaction."""
    sellers = read_raw(spark, data_dir, SELLERS)
    key = SELLERS.load_key
    with _open_databases(spark, open_database, 1) as (database,):
        target = database.table(SELLERS.warehouse_name)
        target.replace(keep_first(drop_export_date(earlier(sellers)), key))
        target.upsert(keep_first(drop_export_date(later(sellers)), key), key)
        return materialize(target.read())


def refresh_sql_warehouse(
    spark: SparkSession,
    data_dir: str,
    open_database: DatabaseFactory = _open_temp_database,
) -> DataFrame:
    """Run the daily job twice against source, staging and warehouse databases, and return totals per warehouse table."""
    landing_dir = land_files(spark, data_dir)
    workspace = create_workspace(spark, "refresh")
    with _open_databases(spark, open_database, 3) as (
        source_db,
        staging_db,
        warehouse_db,
    ):
        sellers = source_db.table(SELLERS.name)
        sellers.replace(drop_export_date(read_raw(spark, data_dir, SELLERS)))
        sources = build_sources(landing_dir, {SELLERS.name: sellers.read()})
        warehouse = Warehouse(
            MARKETPLACE, warehouse_db, KeyStore(workspace / "key_maps")
        )
        warehouse.create(_infer_time_columns(spark, sources))
        for run_no in (1, 2):
            refresh(
                sources, staging_db, workspace.table("quarantine"), warehouse, run_no
            )

        warehouse_tables = warehouse.read()
        totals = {}
        for spec in MARKETPLACE:
            df = warehouse_tables[spec.name]
            identity_count = (
                count_distinct(spec.identity)
                if spec.identity
                else lit(None).cast("bigint")
            )
            totals[spec.name] = df.agg(
                F.count("*").alias("stored_rows"),
                id_sum(df),
                identity_count.alias("identity_values"),
            )
        return materialize(union_with_source_label(totals))


@contextmanager
def _open_databases(
    spark: SparkSession, open_database: DatabaseFactory, count: int
) -> Iterator[list[Database]]:
    with ExitStack() as stack:
        connections = [stack.enter_context(open_database(spark)) for _ in range(count)]
        yield [
            (SqliteDatabase if isinstance(conn, SqliteFile) else Database)(spark, conn)
            for conn in connections
        ]


def _infer_time_columns(spark: SparkSession, sources: Sources) -> TimeColumns:
    """Infer timestamp columns as the initial load would, so that tables created in advance get the same types."""
    batch = sources.scan(spark, [spec for spec in MARKETPLACE if spec.file_format])
    return resolve_time_columns(
        MARKETPLACE,
        {name: batch[name].accepted() for name in batch.schemas} | sources.tables,
    )
