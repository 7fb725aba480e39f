"""A streaming sink that commits each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillkeeper.jobs.incremental import KeyedTable, fold_appends
from tillkeeper.sources.scratch import scratch_scope
from tillkeeper.sources.store import Store, TableWrite


def start(
    name: str,
    stream: DataFrame,
    store: Store,
    build_writes: Callable[[DataFrame], Sequence[TableWrite]],
    every: str | None = None,
    keyed_tables: Sequence[KeyedTable] = (),
) -> StreamingQuery:
    """Commit `build_writes(batch_df)` for each micro-batch and compact `keyed_tables` as needed.

    `every` is the trigger interval, such as '1 minute'. If omitted, the stream processes all
    available data and stops. The checkpoint is kept in the store and the batch ID is committed with
    the writes, so an already committed batch is skipped if Spark replays it after a restart.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            return
        with scratch_scope():
            writes = build_writes(batch_df)
            store.publish(*writes, notes={last_batch_key: batch_id})
        for write in writes:
            if write.is_append:
                fold_appends(store, write.table)
        for table in keyed_tables:
            table.fold_if_due(store)

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.location}/checkpoints/{name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
