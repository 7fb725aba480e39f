"""A Parquet table store with atomic multi-table commits.

Spark writes each batch to a new folder. A versioned JSON manifest then lists the folders, or
*segments*, that make up each table. Readers use the latest manifest, so they never see partial
output from a failed job. Nothing is overwritten or deleted. A store supports one writer at a time.
A concurrent writer normally fails on commit, but this is best-effort conflict detection, not a lock.
"""

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.session import run_in_parallel
from tillkeeper.sources import files
from tillkeeper.sources.schemas import (
    HISTORY_SCHEMAS,
    INPUT_SCHEMAS,
    SALES_TABLES,
    table_path,
)
from tillkeeper.sources.scratch import create_scratch_folder

# Writes are partitioned by this column if present. Each partition value labels one segment.
SEGMENT_COLUMN = "store_segment"

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class TableWrite:
    """New rows for a table, the segments they supersede (None for all), and Parquet options."""

    table: str
    rows: DataFrame
    supersedes: Collection[str] | None
    options: Mapping[str, Any]

    @property
    def is_append(self) -> bool:
        """Whether the write preserves all existing rows."""
        return self.supersedes is not None and not self.supersedes


def replace(
    table: str, df: DataFrame, segments: Collection[str] | None = None, **options: Any
) -> TableWrite:
    """Build a write that replaces the whole table, or only the given segments, with `df`."""
    return TableWrite(table, df, segments, options)


def append(table: str, df: DataFrame, **options: Any) -> TableWrite:
    """Build a write that appends `df` to the table, creating the table if needed."""
    return TableWrite(table, df, (), options)


@dataclass(frozen=True)
class WriteResult:
    """The rows written by one `publish` call, keyed by table name. Files are listed lazily."""

    read: Callable[[str], DataFrame]

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)


class Store:
    """A versioned table store at `location`, or in a scratch folder if `location` is None.

    Sales tables not yet in the store fall back to `base_dir`. Their files are referenced in place
    and are never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        base_dir: str | None = None,
    ):
        self.spark = spark
        self.location = location or create_scratch_folder(spark)
        self._lock = threading.Lock()
        names = files.list_names(spark, f"{self.location}/versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        manifest = {"tables": {}, "notes": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_file(self.version))
            )
        self._tables = (self._base_tables(base_dir) if base_dir else {}) | manifest[
            "tables"
        ]
        self.notes: dict[str, Any] = manifest["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return list(self._tables)

    @property
    def identity(self) -> str | None:
        """A fingerprint distinguishing this store from copies and earlier stores at its path."""
        first_manifest = files.qualify_path(self.spark, self._version_file(1))
        return (
            files.get_fingerprint(self.spark, first_manifest) if self.version else None
        )

    def segments(self, table: str) -> dict[str, str]:
        """Return the table's segment locations, keyed by label."""
        return self._locations(self._tables[table])

    def segment_ids(self, table: str) -> dict[str, str]:
        """Return segment labels, keyed by an ID that is never reused for different files."""
        labels_by_id = {}
        for label, location in self.segments(table).items():
            path_match = re.search(r"/tables/[^/]+/[0-9a-f]{32}(/[^/]+)?$", location)
            hash_key = (
                path_match[0]
                if path_match
                else files.get_fingerprint(self.spark, location)
            )
            labels_by_id[hashlib.sha256(hash_key.encode()).hexdigest()[:24]] = label
        return labels_by_id

    def read(self, table: str, segments: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given segments. Later commits are not visible."""
        if table in self:
            return self._scan(self._tables[table], segments)
        if table in HISTORY_SCHEMAS:
            return self._scan({"schema": HISTORY_SCHEMAS[table], "segments": {}})
        raise LookupError(f"the store at {self.location} has no table {table!r}")

    def publish(
        self,
        *writes: TableWrite,
        notes: CommitMetadata | Callable[[WriteResult], CommitMetadata] | None = None,
    ) -> WriteResult:
        """Atomically commit the writes and the `notes` metadata, and return the written rows.

        If `notes` is callable, it receives the written rows before they become visible to readers.
        """
        names = [write.table for write in writes]
        if len(set(names)) < len(names):
            raise ValueError(f"a table can be written only once at a time: {names}")
        entries = dict(
            zip(names, run_in_parallel(self.spark, self._write, writes), strict=True)
        )
        result = WriteResult(lambda table: self._scan(entries[table]))
        notes = notes(result) if callable(notes) else notes
        with self._lock:
            tables = dict(self._tables)
            for write in writes:
                entry = entries[write.table]
                retained = _get_retained_segments(
                    tables.get(write.table), write.supersedes
                )
                tables[write.table] = entry | {"segments": retained | entry["segments"]}
            manifest = {"tables": tables, "notes": self.notes | dict(notes or {})}
            files.create_text(
                self.spark, self._version_file(self.version + 1), json.dumps(manifest)
            )
            self.version, self._tables, self.notes = (
                self.version + 1,
                tables,
                manifest["notes"],
            )
        return result

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded versions and failed jobs, for retention cleanup.

        Call this only when no job is writing, since uncommitted output is also listed.
        """
        referenced = {
            "/".join(folder.split("/")[:3])
            for entry in self._tables.values()
            for folder in entry["segments"].values()
        }
        all_folders = (
            f"tables/{table}/{write_id}"
            for table in files.list_names(self.spark, f"{self.location}/tables")
            for write_id in files.list_names(
                self.spark, f"{self.location}/tables/{table}"
            )
        )
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _write(self, write: TableWrite) -> dict:
        write_id = uuid.uuid4().hex
        folder = f"tables/{write.table}/{write_id}"
        location = f"{self.location}/{folder}"
        writer = write.rows.write.options(**write.options)
        if SEGMENT_COLUMN in write.rows.columns:
            writer.partitionBy(SEGMENT_COLUMN).parquet(location)
            segments = {
                name.removeprefix(f"{SEGMENT_COLUMN}="): f"{folder}/{name}"
                for name in files.list_names(self.spark, location)
                if name.startswith(f"{SEGMENT_COLUMN}=")
            }
        else:
            writer.parquet(location)
            segments = {write_id: folder}
        schema = write.rows.drop(SEGMENT_COLUMN).schema.toNullable().toDDL()
        return {"schema": schema, "segments": segments}

    def _locations(self, entry: dict) -> dict[str, str]:
        # Segments owned by the store use relative paths, so the store can be moved or copied.
        return {
            label: (
                f"{self.location}/{folder}" if folder.startswith("tables/") else folder
            )
            for label, folder in entry["segments"].items()
        }

    def _scan(self, entry: dict, labels: Collection[str] | None = None) -> DataFrame:
        paths = self._locations(entry)
        selected = paths if labels is None else paths.keys() & labels
        if not selected:
            # limit(0) tells the optimizer the table is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], entry["schema"]).limit(0)
        return self.spark.read.schema(entry["schema"]).parquet(
            *(paths[label] for label in selected)
        )

    def _base_tables(self, base_dir: str) -> dict[str, dict]:
        base_store = Store(self.spark, files.qualify_path(self.spark, base_dir))
        tables = {}
        for name in SALES_TABLES:
            default_segments = {"base": table_path(base_store.location, name)}
            segments = (
                base_store.segments(name) if name in base_store else default_segments
            )
            tables[name] = {"schema": INPUT_SCHEMAS[name], "segments": segments}
        return tables

    def _version_file(self, version: int) -> str:
        return f"{self.location}/versions/{version:010d}.json"


def _get_retained_segments(
    entry: dict | None, superseded: Collection[str] | None
) -> dict[str, str]:
    if entry is None or superseded is None:
        return {}
    excluded = set(superseded)
    return {
        label: folder
        for label, folder in entry["segments"].items()
        if label not in excluded
    }
