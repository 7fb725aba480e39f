"""Streaming jobs that monitor the change feed and the query log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillkeeper.jobs import auditing
from tillkeeper.jobs.incremental import filter_unseen_rows, upsert
from tillkeeper.operators import access, audit, workload
from tillkeeper.operators.rights import build_user_masks
from tillkeeper.sources.scratch import materialize
from tillkeeper.sources.store import Store, TableWrite, append
from tillkeeper.streaming import sink

DENIED_ACCESSES = "refused_accesses"
HOURLY_LOAD = "hourly_query_load"
COUNTED_QUERIES = "counted_queries"


def audit_changes(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append one row to the audit log for each customer and product change."""

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        return [auditing.new_audit_rows_write(store, batch_df)]

    return sink.start(
        "audit", audit.select_audited_changes(feed), store, build_writes, every
    )


def raise_alerts(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each statement's alerts to the outbox once, even if its rows span micro-batches."""

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        return [auditing.new_alerts_write(store, batch_df)]

    return sink.start(
        "alerts", audit.match_alert_rules(feed), store, build_writes, every
    )


def flag_denied_accesses(
    query_log: DataFrame,
    principals: DataFrame,
    lookups: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each logged access that no grant allows. Grants are read when the stream starts."""
    permission_masks = materialize(build_user_masks(principals, lookups))

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        checked = access.check_accesses(batch_df, permission_masks, lookups)
        denied = checked.filter(~F.col("allowed")).drop("allowed")
        new_denials = filter_unseen_rows(
            store, denied, ["query_id", "access_no"], DENIED_ACCESSES
        )
        return [append(DENIED_ACCESSES, new_denials)]

    return sink.start(
        "refusals", access.extract_table_accesses(query_log), store, build_writes, every
    )


def count_long_queries(
    query_log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain total and long-running user query counts per hour and command type."""

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        new_queries = materialize(
            filter_unseen_rows(
                store, batch_df, ["query_id"], COUNTED_QUERIES
            ).distinct()
        )
        hourly_load = workload.aggregate_hourly_load(new_queries)
        partition_date = F.col("hour_start").cast("date")
        return [
            append(COUNTED_QUERIES, new_queries.select("query_id")),
            upsert(
                store,
                HOURLY_LOAD,
                hourly_load,
                partition_date,
                lambda existing: workload.aggregate_hourly_load(new_queries, existing),
            ),
        ]

    queries = workload.filter_user_queries(query_log).select(
        "query_id", "start_time", "command_type", "elapsed_ms", "cpu_ms"
    )
    return sink.start("query_load", queries, store, build_writes, every)
