"""Full, differential and log backup and restore for a database.

Each backup is a separate store whose metadata (`notes`) records its contents and its position in
the backup chain. The metadata is committed after the last table, so an incomplete backup cannot be
opened. `mark` is the backup's watermark: the seq of its last change, or None before any change.

Customers and products are backed up at record level using the change log. For all other tables,
such as the archive and the audit log, a backup stores the segments added since the backup it is
based on, and records the ids of all current segments.
"""

import itertools
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.operators import replay
from tillkeeper.operators.integrity import compare_copy
from tillkeeper.operators.rows import row_counts, union_all
from tillkeeper.sources import files
from tillkeeper.sources.database import Database
from tillkeeper.sources.footers import reopen_for_count_pushdown
from tillkeeper.sources.schemas import CHANGE_LOG, TRACKED_TABLES
from tillkeeper.sources.store import SEGMENT_COLUMN, Store, WriteResult, append, replace

FULL = "full"
DIFFERENTIAL = "differential"
LOG = "log"
CHANGES = "changes"

_TRACKED = {table.name: table for table in TRACKED_TABLES}


class BackupError(Exception):
    """A backup is missing, already exists without `overwrite` set, or breaks the backup chain."""


def open_backup(spark: SparkSession, location: str, kind: str) -> Store:
    """Open the backup at `location`, checking that it is complete and of the given kind."""
    backup = Store(spark, location)
    if backup.notes.get("kind") != kind:
        raise BackupError(f"there is no complete {kind} backup at {location}")
    return backup


def find_latest_full_backup(database: Database, backup_dir: str) -> Store | None:
    """Return the latest full backup of this database in `backup_dir`, or None.

    For input tables, the backup must have been taken from exactly their current files.
    """
    current_ids = {} if database.is_live else database.segment_ids()
    names = files.list_names(database.spark, backup_dir)
    backups = (Store(database.spark, f"{backup_dir}/{name}") for name in names)
    candidates = [
        backup
        for backup in backups
        if (backup.notes.get("kind"), backup.notes.get("database"))
        == (FULL, database.identity)
        and all(name in backup for name in _TRACKED.keys() & database.table_names)
        and all(
            backup.notes["segments"].get(name) == ids
            for name, ids in current_ids.items()
        )
    ]
    return max(candidates, key=lambda backup: backup.notes["finished_at"], default=None)


def back_up_full(database: Database, location: str, overwrite: bool = False) -> Store:
    """Copy all tables and record their row counts."""
    segments = database.segment_ids()
    return _write(
        database, location, {}, segments, overwrite, kind=FULL, mark=database.mark()
    )


def back_up_differential(
    database: Database,
    full_backup: Store,
    location: str,
    mark: int | None,
    overwrite: bool = False,
) -> Store:
    """Back up the diff between the full backup and the tables as of `mark`.

    Only records that appear in the change log are compared. If a snapshot table's files were
    replaced since the full backup, its changes are unlogged, so the entire table is compared.
    """
    _check_same_database(full_backup, database.identity)
    changes = replay.filter_up_to_watermark(
        replay.filter_after_watermark(database.log(), full_backup.notes["mark"]), mark
    )
    current_ids, diffs = database.segment_ids(), {}
    for name in _TRACKED.keys() & database.table_names:
        table = _TRACKED[name]
        base_df = full_backup.read(name)
        if database.is_live or current_ids[name] == full_backup.notes["segments"][name]:
            diffs[name] = replay.compute_net_diff(base_df, changes, table)
        else:
            current_df = replay.replay(database.store.read(name), changes, table).drop(
                "last_seq"
            )
            diffs[name] = replay.diff_snapshots(base_df, current_df, table.key)
    metadata = {
        "mark": mark,
        "full_name": full_backup.notes["name"],
        "full_id": full_backup.notes["id"],
    }
    segments = _new_segments(database, full_backup, skip=list(_TRACKED))
    return _write(
        database, location, diffs, segments, overwrite, kind=DIFFERENTIAL, **metadata
    )


def back_up_log(
    database: Database,
    previous_backup: Store | None,
    location: str,
    mark: int | None,
    overwrite: bool = False,
    **metadata,
) -> Store:
    """Back up deduplicated changes after `previous_backup` up to `mark`, with full row images."""
    if previous_backup is not None:
        _check_same_database(previous_backup, database.identity)
    after = None if previous_backup is None else previous_backup.notes["mark"]
    changes = replay.filter_up_to_watermark(
        replay.filter_after_watermark(database.log(), after), mark
    )
    # Shuffle only if needed: changes clustered by table and seq let a restore skip files on both.
    if _may_have_duplicates(database, after):
        changes = changes.distinct()
    logged_tables = (
        [*_TRACKED, CHANGE_LOG] if database.is_live else database.table_names
    )
    metadata |= {
        "kind": LOG,
        "after": after,
        "mark": max(after, mark, key=_mark_sort_key),
    }
    segments = _new_segments(database, previous_backup, skip=logged_tables)
    return _write(
        database, location, {CHANGES: changes}, segments, overwrite, **metadata
    )


def export_log(
    database: Database, backup_dir: str, cutoffs: Sequence[datetime] = ()
) -> list[Store]:
    """Bring the numbered log backups in `backup_dir` up to date and return them all.

    Each cutoff not yet exported gets an export up to the last change before it, and a final export
    covers any remaining new data. Late-arriving changes are appended to the export that covers
    their seq, so after any run every change is in exactly one export.
    """
    locations = (f"{backup_dir}/log_{number:06d}" for number in itertools.count(1))
    stores = (Store(database.spark, location) for location in locations)
    exports = list(itertools.takewhile(lambda export: export.version, stores))
    if exports:
        _check_same_database(exports[-1], database.identity)
        _add_late_changes(exports, database.log())

    cutoffs = [*cutoffs, None]
    for cutoff, mark in zip(
        cutoffs, replay.get_watermarks_before(database.log(), cutoffs)
    ):
        label = cutoff and cutoff.isoformat()
        is_exported = label in (export.notes["moment"] for export in exports)
        if is_exported and (cutoff or not _is_behind(exports[-1], database, mark)):
            continue
        full_backup = (
            find_latest_full_backup(database, backup_dir)
            if database.is_live and not exports
            else None
        )
        location = f"{backup_dir}/log_{len(exports) + 1:06d}"
        previous_backup = exports[-1] if exports else full_backup
        exports.append(
            back_up_log(database, previous_backup, location, mark, moment=label)
        )
    return exports


def compare_tables(replica: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare a full backup or restored database with its source tables, value by value."""
    return union_all(
        compare_copy(source_df, replica.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, source_df in tables.items()
    )


def check_tables_equal(replica: Store, database: Database) -> None:
    """Raise BackupError unless `replica` exactly matches every table in the database."""
    mismatches = compare_tables(replica, database.tables()).filter(
        "mismatched_rows > 0"
    )
    if mismatched_tables := [
        row.table_name for row in mismatches.select("table_name").collect()
    ]:
        raise BackupError(
            f"{replica.location} differs from the database in {sorted(mismatched_tables)}"
        )


def restore(
    target: Store,
    full_path: str,
    differential_path: str | None = None,
    logs: Sequence[str] = (),
) -> None:
    """Restore the full, differential and log backups, in that order, into `target`.

    The whole chain is validated before anything is written, and tables become visible only after
    the last step, so an interrupted restore can simply be rerun. A customers-only differential
    does not restore products, since they would reflect a different point in time.
    """
    full_backup = open_backup(target.spark, full_path, FULL)
    chain = [full_backup]
    mark = full_backup.notes["mark"]
    tables = {
        name: full_backup.read(name)
        for name in _TRACKED
        if name in full_backup.notes["segments"]
    }

    if differential_path is not None:
        chain.append(
            diff_backup := open_backup(target.spark, differential_path, DIFFERENTIAL)
        )
        if diff_backup.notes["full_id"] != full_backup.notes["id"]:
            raise BackupError(
                f"{differential_path} was not taken against the full backup now at {full_path}"
            )
        tables = {
            name: replay.apply_diff(df, diff_backup.read(name), _TRACKED[name].key)
            for name, df in tables.items()
            if name in diff_backup.notes["row_counts"]
        }
        mark = diff_backup.notes["mark"]

    exports, end_mark = _open_log_chain(full_backup, logs, mark)
    tables |= _assemble_segments([*chain, *exports])
    if exports:
        # Changes up to `mark` are replayed too. This is a no-op except for late-arriving changes.
        feed = union_all(export.read(CHANGES) for export in exports)
        for name in _TRACKED.keys() & tables:
            tables[name] = replay.replay(tables[name], feed, _TRACKED[name]).drop(
                "last_seq"
            )
        if full_backup.notes["database"] is not None:
            base_log = tables.get(CHANGE_LOG, feed.limit(0))
            tables[CHANGE_LOG] = base_log.unionByName(
                replay.filter_after_watermark(feed, mark)
            )

    target.publish(
        *(replace(*table) for table in tables.items()), notes={"restored_to": end_mark}
    )


def _open_log_chain(
    full_backup: Store, locations: Sequence[str], mark: int | None
) -> tuple[list[Store], int | None]:
    """Return the log backups and their final watermark, checking for gaps from `mark` onward."""
    exports = [open_backup(full_backup.spark, location, LOG) for location in locations]
    for export in exports:
        _check_same_database(export, full_backup.notes["database"])
        start = export.notes["after"]
        end = export.notes["mark"]
        if not _mark_sort_key(start) <= _mark_sort_key(mark) <= _mark_sort_key(end):
            raise BackupError(
                f"{export.location} runs from {start} to {end}, not on from {mark}"
            )
        mark = end
    return exports, mark


def _assemble_segments(chain: Sequence[Store]) -> dict[str, DataFrame]:
    """Rebuild each untracked table from the segments listed by the latest backup covering it."""
    required_ids = {
        name: backup.notes["segments"][name]
        for backup in sorted(chain, key=lambda backup: backup.notes["database_version"])
        for name in backup.notes["held"].keys() - _TRACKED.keys()
    }
    tables = {}
    for name, ids in required_ids.items():
        parts, missing_ids = [], set(ids)
        for backup in (
            backup for backup in chain if name in backup.notes["row_counts"]
        ):
            stored_ids = set(backup.notes["held"][name])
            parts.append(
                backup.read(
                    name,
                    None if stored_ids <= missing_ids else stored_ids & missing_ids,
                )
            )
            missing_ids -= stored_ids
        if missing_ids:
            raise BackupError(f"a backup with rows of {name} is missing from the chain")
        tables[name] = union_all(parts)
    return tables


def _add_late_changes(exports: Sequence[Store], feed: DataFrame) -> None:
    exported_seqs = union_all(export.read(CHANGES).select("seq") for export in exports)
    in_range_df = replay.filter_after_watermark(feed, exports[0].notes["after"])
    in_range_df = replay.filter_up_to_watermark(in_range_df, exports[-1].notes["mark"])
    late_seqs = (
        in_range_df.select("seq").distinct().join(exported_seqs, "seq", "left_anti")
    )
    count_exprs = (
        F.count_if(F.col("seq") <= F.lit(export.notes["mark"])) for export in exports
    )
    running_totals = itertools.pairwise([0, *late_seqs.agg(*count_exprs).first()])
    for export, (previous_total, total) in zip(exports, running_totals):
        if total > previous_total:
            late_df = replay.filter_after_watermark(feed, export.notes["after"])
            late_df = replay.filter_up_to_watermark(late_df, export.notes["mark"]).join(
                late_seqs, "seq", "left_semi"
            )
            counts = dict(export.notes["row_counts"])
            counts[CHANGES] += total - previous_total
            export.publish(
                append(CHANGES, late_df.distinct()), notes={"row_counts": counts}
            )


def _may_have_duplicates(database: Database, after: int | None) -> bool:
    """Return whether the log past `after` has shipped or restored changes. Jobs log each once."""
    restored_to = database.store.notes.get("restored_to")
    return not database.is_live or _mark_sort_key(after) < _mark_sort_key(restored_to)


def _is_behind(export: Store, database: Database, mark: int | None) -> bool:
    has_new_rows = database.store.version > export.notes["database_version"]
    return has_new_rows or _mark_sort_key(mark) > _mark_sort_key(export.notes["mark"])


def _new_segments(
    database: Database, since: Store | None, skip: Sequence[str]
) -> dict[str, list[str] | None]:
    """Map each table to its segment ids not listed in `since`, or to None if none are new."""
    known_ids = {} if since is None else since.notes["segments"]
    return {
        name: (
            sorted(set(ids) - set(known_ids[name])) or None
            if name in known_ids
            else ids
        )
        for name, ids in database.segment_ids().items()
        if name not in skip
    }


def _write(
    database: Database,
    location: str,
    change_tables: Mapping[str, DataFrame],
    segments: Mapping[str, list[str] | None],
    overwrite: bool,
    **metadata,
) -> Store:
    backup = Store(database.spark, location)
    if backup.version and not overwrite:
        raise BackupError(f"{location} already holds a backup")
    ids_to_copy = {name: ids for name, ids in segments.items() if ids is not None}
    tables = {
        name: _read_segments(database.store, name, ids)
        for name, ids in ids_to_copy.items()
    }
    tables |= change_tables
    metadata |= {
        "name": location.rstrip("/").rpartition("/")[2],
        "id": uuid.uuid4().hex,
        "database": database.identity,
        "database_version": database.store.version,
        "segments": database.segment_ids(),
        "held": segments,
    }

    def build_metadata(write_result: WriteResult) -> dict:
        written_tables = reopen_for_count_pushdown(
            backup.spark, {name: write_result[name] for name in tables}
        )
        counts = row_counts(**written_tables).first().asDict()
        return metadata | {
            "row_counts": counts,
            "finished_at": datetime.now(UTC).isoformat(),
        }

    backup.publish(*(replace(*table) for table in tables.items()), notes=build_metadata)
    return backup


def _read_segments(store: Store, table: str, ids: Sequence[str]) -> DataFrame:
    """Read segments by id. Multiple untracked segments are tagged by id for selective restore."""
    labels = store.segment_ids(table)
    if len(ids) <= 1 or table in _TRACKED:
        return store.read(table, [labels[segment_id] for segment_id in ids])
    return union_all(
        store.read(table, [labels[segment_id]]).withColumn(
            SEGMENT_COLUMN, F.lit(segment_id)
        )
        for segment_id in ids
    )


def _check_same_database(backup: Store, database_id: str | None) -> None:
    if backup.notes["database"] != database_id:
        raise BackupError(f"{backup.location} is a backup of another database")


def _mark_sort_key(mark: int | None) -> float:
    return float("-inf") if mark is None else mark
