"""Backup and restore for input tables and their change feed, or a store and its change log.

`backups` is the root folder, with one subfolder per backup. If omitted, backups are written to a
scratch folder, which is useful for trial runs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.jobs import backups as backup_jobs
from tillkeeper.operators import replay
from tillkeeper.operators.changes import action_type
from tillkeeper.operators.rows import row_counts, create_small_df, union_all
from tillkeeper.session import run_in_parallel
from tillkeeper.sources.database import Database
from tillkeeper.sources.schemas import CUSTOMERS, PRODUCTS, TRACKED_TABLES
from tillkeeper.sources.scratch import materialize, create_scratch_folder
from tillkeeper.sources.store import Store, replace
from tillkeeper.sources.tables import read_table

_TRACKED_NAMES = [table.name for table in TRACKED_TABLES]


def full_backup(
    spark: SparkSession,
    data_dir: str,
    backups: str | None = None,
    name: str | None = None,
    overwrite: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Write a full backup of all tables and verify it against the source.

    `name` defaults to full_YYYYMMDD for today. If `verify` is false, only row counts are returned.
    """
    location = f"{_resolve_backup_folder(spark, backups)}/{name or datetime.now().strftime('full_%Y%m%d')}"
    database = Database(spark, data_dir)
    backup = backup_jobs.back_up_full(database, location, overwrite)
    if verify:
        return _compare_with_database(backup, database)
    counts = [
        {"table_name": t, "row_count": n} for t, n in backup.notes["row_counts"].items()
    ]
    return create_small_df(spark, counts, "table_name string, row_count bigint")


def verify_copy(spark: SparkSession, data_dir: str, copy: str) -> DataFrame:
    """Compare a full backup or restored database with the source tables, value by value."""
    return _compare_with_database(Store(spark, copy), Database(spark, data_dir))


def differential_backup(
    spark: SparkSession,
    data_dir: str,
    backups: str | None = None,
    taken_at: datetime | None = None,
    full_name: str | None = None,
) -> DataFrame:
    """Write a differential backup and return the customer and product records it contains.

    The base is `full_name` if given, otherwise the folder's latest full backup of these tables,
    which is created if missing. The differential is written next to the base as
    <base>_differential_<suffix>, where the suffix is `taken_at` or the watermark.
    """
    folder = _resolve_backup_folder(spark, backups)
    database = _open_source_database(spark, data_dir)
    if full_name is None:
        base_backup = _create_full_backup(database, folder)
    else:
        base_backup = backup_jobs.open_backup(
            spark, f"{folder}/{full_name}", backup_jobs.FULL
        )
    differential = _create_differential_backup(database, base_backup, taken_at)
    changes_by_table = {
        table: differential.read(table.name) for table in TRACKED_TABLES
    }
    return replay.union_records(changes_by_table, lead=["change_kind"])


def log_backup(
    spark: SparkSession,
    data_dir: str,
    backups: str | None = None,
    taken_at: tuple[datetime, ...] = (),
) -> DataFrame:
    """Export changes not yet in the folder's log backups and return all exported changes.

    A change feed can be split into one batch per timestamp in `taken_at`, plus a final batch for
    the remaining changes.
    """
    database = _open_source_database(spark, data_dir, tables=[])
    _validate_backup_times(database, taken_at)
    exports = backup_jobs.export_log(
        database, _resolve_backup_folder(spark, backups), taken_at
    )
    return union_all(
        export.read(backup_jobs.CHANGES).select(
            "seq",
            F.lit(export_no).alias("export_no"),
            "statement_id",
            "table_name",
            "record_id",
            "action_ts",
            action_type().alias("action_type"),
        )
        for export_no, export in enumerate(exports, start=1)
    )


def restore_backups(
    spark: SparkSession,
    data_dir: str,
    store: str,
    differential: str | None = None,
    logs: tuple[str, ...] = (),
) -> DataFrame:
    """Restore the full backup at `data_dir`, apply any differential and logs; return row counts."""
    target = Store(spark, store)
    backup_jobs.restore(target, data_dir, differential, logs)
    return row_counts(**{table: target.read(table) for table in sorted(target.tables)})


def restore_database(
    spark: SparkSession,
    data_dir: str,
    backups: str | None = None,
    store: str | None = None,
    differential_at: datetime | None = None,
) -> DataFrame:
    """Take full, differential and log backups of customers and products, and restore from them."""
    database = _open_source_database(spark, data_dir)
    base_backup = _create_full_backup(database, _resolve_backup_folder(spark, backups))
    differential = _create_differential_backup(database, base_backup, differential_at)
    (end_watermark,) = replay.get_watermarks_before(database.log(), [None])
    location = f"{differential.location}_tail"
    tail_log = backup_jobs.back_up_log(
        database, differential, location, end_watermark, overwrite=True
    )

    target = Store(spark, store)
    backup_jobs.restore(
        target, base_backup.location, differential.location, [tail_log.location]
    )
    return replay.union_records(
        {table: target.read(table.name) for table in TRACKED_TABLES}
    )


def restore_differential(
    spark: SparkSession,
    data_dir: str,
    backups: str | None = None,
    store: str | None = None,
    taken_at: tuple[datetime, ...] = (),
) -> DataFrame:
    """Take differential backups of customers, then restore only the base and the latest one."""
    database = _open_source_database(spark, data_dir, [CUSTOMERS.name])
    base_backup = _create_full_backup(database, _resolve_backup_folder(spark, backups))
    backup_times = sorted(set(taken_at))
    differentials = run_in_parallel(
        spark,
        lambda ts: _create_differential_backup(database, base_backup, ts, "customers"),
        backup_times or [None],
    )
    target = Store(spark, store)
    backup_jobs.restore(target, base_backup.location, differentials[-1].location)
    return target.read(CUSTOMERS.name)


def point_in_time_restore(
    spark: SparkSession, data_dir: str, moment: datetime, store: str | None = None
) -> DataFrame:
    """Restore the product table as of `moment` by replaying the change log up to that time."""
    database = Database(spark, data_dir)
    changes = replay.filter_up_to_time(database.log(), moment)
    recovered = replay.replay(
        _get_initial_snapshots(database)[PRODUCTS], changes, PRODUCTS
    )
    table = "recovered_products"
    return Store(spark, store).publish(replace(table, recovered))[table]


def verify_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the change log. Run this before relying on the log for recovery."""
    database = Database(spark, data_dir)
    return replay.find_log_gaps(_get_initial_snapshots(database), database.log())


def undelete_customers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Use the change log to recover deleted customers that are still referenced by orders.

    The rows are stored with the customer table's schema so they can be appended to it.
    """
    change_log = Database(spark, data_dir).log()
    orders = read_table(spark, data_dir, "order_headers")
    deleted_customers = materialize(
        replay.find_deleted_customers_with_orders(change_log, orders)
    )
    accounts = deleted_customers.select(CUSTOMERS.key, *CUSTOMERS.columns)
    Store(spark, store).publish(replace("recovered_customers", accounts))
    return deleted_customers


def _resolve_backup_folder(spark: SparkSession, backups: str | None) -> str:
    return backups or create_scratch_folder(spark)


def _open_source_database(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _TRACKED_NAMES
) -> Database:
    """Open a live store in full, since its jobs write many tables; otherwise open only `tables`."""
    database = Database(spark, data_dir)
    return database if database.is_live else Database(spark, data_dir, tables)


def _compare_with_database(copy: Store, database: Database) -> DataFrame:
    backup_name_col = F.lit(copy.location.rstrip("/").rpartition("/")[2]).alias(
        "backup_name"
    )
    return backup_jobs.compare_tables(copy, database.tables()).select(
        backup_name_col, "*"
    )


def _create_full_backup(database: Database, folder: str) -> Store:
    if (
        latest_backup := backup_jobs.find_latest_full_backup(database, folder)
    ) is not None:
        return latest_backup
    return backup_jobs.back_up_full(
        database, f"{folder}/full_{datetime.now():%Y%m%dT%H%M%S%f}"
    )


def _create_differential_backup(
    database: Database,
    base_backup: Store,
    taken_at: datetime | None,
    kind: str = "differential",
) -> Store:
    """Write a differential against `base_backup`, covering changes made before `taken_at`."""
    _validate_backup_times(database, [taken_at])
    (watermark,) = replay.get_watermarks_before(database.log(), [taken_at])
    suffix = f"{taken_at:%Y%m%dT%H%M%S}" if taken_at else watermark or 0
    location = f"{base_backup.location}_{kind}_{suffix}"
    return backup_jobs.back_up_differential(
        database, base_backup, location, watermark, overwrite=True
    )


def _validate_backup_times(
    database: Database, backup_times: Sequence[datetime | None]
) -> None:
    if database.is_live and any(backup_times):
        raise ValueError("a store can be backed up only as it is now")


def _get_initial_snapshots(database: Database) -> dict:
    """Return customer and product snapshots from before the first logged change."""
    tables = {table: database.store.read(table.name) for table in TRACKED_TABLES}
    if not database.is_live:
        return tables
    return {
        table: replay.rewind(df, database.log(), table) for table, df in tables.items()
    }
