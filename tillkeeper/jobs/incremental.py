"""Helpers for incremental table writes whose cost scales with the batch size."""

import itertools
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.operators.rows import exclude_existing_rows, union_all
from tillkeeper.sources.scratch import materialize
from tillkeeper.sources.store import SEGMENT_COLUMN, Store, TableWrite, append, replace

# A keyed table is compacted once its pending changes exceed this fraction of its row count.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per `key`. Changes are appended to a separate table.

    `combine` lists the aggregates that merge a key's base row and pending changes into one row.
    """

    name: str
    key: str
    combine: Sequence[Column]

    def create(self, store: Store, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if self.name not in store:
            self._rewrite(store, df)

    def change(self, df: DataFrame) -> TableWrite:
        """Return a write that appends changes without reading or rewriting the base table."""
        return append(self._pending, df)

    def read(self, store: Store) -> DataFrame:
        """Return the current rows, aggregating only the keys with pending changes."""
        base_df = store.read(self.name)
        pending_df = store.read(self._pending)
        changed_keys = pending_df.select(self.key).distinct()
        versions_df = union_all(
            [base_df.join(changed_keys, self.key, "left_semi"), pending_df]
        )
        merged_df = versions_df.groupBy(self.key).agg(*self.combine)
        return base_df.join(changed_keys, self.key, "left_anti").unionByName(merged_df)

    def fold_if_due(self, store: Store) -> None:
        """Compact if pending changes exceed the threshold. Write amplification stays constant."""
        if (
            store.read(self._pending).count()
            > COMPACTION_RATIO * store.notes[f"rows_of_{self.name}"]
        ):
            self._rewrite(store, self.read(store))

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def _rewrite(self, store: Store, df: DataFrame) -> None:
        store.publish(
            replace(self.name, df),
            replace(self._pending, df.limit(0)),
            notes=lambda write_result: {
                f"rows_of_{self.name}": write_result[self.name].count()
            },
        )


def get_high_water_marks(
    store: Store, state_key: str, id_columns: Mapping[str, Sequence[Column]]
) -> dict[str, int]:
    """Return the maximum value seen for each id column in the tables, omitting ids with none.

    The result is cached in the store's metadata with the segments it covers, and saved on the next
    commit. Later calls with the same `state_key` scan only the segments written since, by any job.
    """
    state = store.notes.get(state_key, {"highest": {}, "covers": []})
    segments = {
        table: store.segment_ids(table) for table in id_columns if table in store
    }
    scanned_ids = set(state["covers"])
    max_values = dict(state["highest"])
    unscanned_dfs = [
        store.read(table, labels).select(*id_columns[table])
        for table, labels_by_id in segments.items()
        if (
            labels := [
                label
                for segment_id, label in labels_by_id.items()
                if segment_id not in scanned_ids
            ]
        )
    ]
    if unscanned_dfs:
        df = union_all(unscanned_dfs)
        for name, value in zip(df.columns, df.agg(*map(F.max, df.columns)).first()):
            if value is not None:
                max_values[name] = max(value, max_values.get(name, value))
    store.notes[state_key] = {
        "highest": max_values,
        "covers": list(itertools.chain(*segments.values())),
    }
    return max_values


def filter_unseen_rows(
    store: Store, df: DataFrame, keys: Sequence[str], *tables: str
) -> DataFrame:
    """Return the rows whose `keys` are not in any of `tables`, with no limit on lookback.

    This makes reruns idempotent and drops late duplicates without keeping state on the executors.
    """
    existing_keys = [
        store.read(table).select(*keys) for table in tables if table in store
    ]
    if not existing_keys:
        return df
    return exclude_existing_rows(
        materialize(df.distinct()), union_all(existing_keys), keys
    )


def partition_into_segments(df: DataFrame, segment_label: Column) -> DataFrame:
    """Partition rows into one segment per `segment_label`, rebalanced into few bounded files."""
    return df.withColumn(SEGMENT_COLUMN, segment_label.cast("string")).hint(
        "rebalance", SEGMENT_COLUMN
    )


def upsert(
    store: Store,
    table: str,
    batch_df: DataFrame,
    segment_label: Column,
    merge_fn: Callable[[DataFrame | None], DataFrame],
) -> TableWrite:
    """Return a write that overwrites only the segments of `table` affected by `batch_df`.

    `merge_fn` takes their existing rows (None if the table is new) and returns their new rows.
    Labels are collected to the driver, so they must always be low-cardinality, e.g. days or months.
    """
    if table not in store:
        return replace(table, partition_into_segments(merge_fn(None), segment_label))
    affected_labels = [
        row[0]
        for row in batch_df.select(segment_label.cast("string")).distinct().collect()
    ]
    return replace(
        table,
        partition_into_segments(
            merge_fn(store.read(table, affected_labels)), segment_label
        ),
        affected_labels,
    )


def fold_appends(store: Store, table: str, fan_in: int = 16) -> None:
    """Run tiered compaction to limit the segment count of a table with frequent appends.

    Every `fan_in` appends are merged into one segment, every `fan_in` of those into one, and so on.
    Both the segment count and write amplification grow only logarithmically.
    """
    for tier in itertools.count():
        pattern = f"tier{tier}-.*" if tier else "[0-9a-f]{32}"
        labels = [
            label for label in store.segments(table) if re.fullmatch(pattern, label)
        ]
        if len(labels) < fan_in:
            return
        merged_label = F.lit(f"tier{tier + 1}-{uuid.uuid4().hex}")
        store.publish(
            replace(
                table,
                store.read(table, labels).withColumn(SEGMENT_COLUMN, merged_label),
                labels,
            )
        )
