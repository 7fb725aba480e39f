"""Jobs that maintain the audit log and alert outbox. Alerts are stored as rows; no email is sent.

Both tables hold rows from the upstream change feed and from local store changes, which are numbered
independently. Every row therefore records its `origin`, and deduplication is done per origin.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.operators import audit
from tillkeeper.operators.changes import filter_by_tables
from tillkeeper.operators.rows import exclude_existing_rows
from tillkeeper.sources.schemas import TrackedTable
from tillkeeper.sources.scratch import materialize, scratch_scope
from tillkeeper.sources.store import Store, TableWrite, append, replace

AUDIT_LOG = "audit_log"
ALERT_OUTBOX = "alert_outbox"

# Values of `origin`. A row's `source_no` is its seq, request_id or statement number in that origin.
FEED = "feed"
PRICE_REQUEST = "request"
SIGN_UP = "sign_up"
STATEMENT = "statement"

# Feed rows use seq as their audit ID. Local IDs are offset far above any seq to avoid collisions.
LOCAL_AUDIT_ID_OFFSET = 8 * 10**15


def read_feed_rows(store: Store, table: str) -> DataFrame:
    """Read the audit log or outbox rows that originated from the change feed."""
    return store.read(table).filter(F.col("origin") == FEED).drop("origin", "source_no")


def new_audit_rows_write(store: Store, audited_df: DataFrame) -> TableWrite:
    """Build an append for feed rows from `select_audited_changes` not already in the audit log."""
    return append(
        AUDIT_LOG,
        _feed_audit_rows(_filter_new_rows(store, AUDIT_LOG, audited_df, ["audit_id"])),
    )


def new_alerts_write(store: Store, matched_df: DataFrame) -> TableWrite:
    """Build an append of feed alerts from `match_alert_rules` output, skipping existing alerts."""
    new_alerts_df = _filter_new_rows(
        store, ALERT_OUTBOX, audit.alerts(matched_df), ["statement_id", "subject"]
    )
    return append(ALERT_OUTBOX, new_alerts_df.withColumn("origin", F.lit(FEED)))


def local_audit_writes(changes_df: DataFrame, origin: str) -> list[TableWrite]:
    """Build audit log and outbox appends for new local changes, which must have a `source_no`."""
    audit_df = audit.format_audit_rows(
        audit.select_audited_changes(changes_df, "source_no")
    )
    audit_df = audit_df.withColumn(
        "audit_id", F.col("audit_id") + LOCAL_AUDIT_ID_OFFSET
    )
    origin_col = F.lit(origin).alias("origin")
    return [
        append(
            AUDIT_LOG,
            audit_df.select(
                *audit_df.drop("source_no").columns, origin_col, "source_no"
            ),
        ),
        append(
            ALERT_OUTBOX,
            audit.alerts(audit.match_alert_rules(changes_df)).select("*", origin_col),
        ),
    ]


@scratch_scope()
def write_audit_log(
    store: Store, feed: DataFrame, *tables: TrackedTable, start_over: bool = False
) -> DataFrame:
    """Write feed changes for `tables` to the audit log and return all their feed audit rows.

    `start_over` overwrites those rows. Rows from other tables and origins are always preserved.
    """
    audited_df = audit.select_audited_changes(filter_by_tables(feed, *tables))
    if start_over:
        table_names = [table.feed_name for table in tables]
        should_overwrite = (F.col("origin") == FEED) & F.col("table_name").isin(
            table_names
        )
        retained_df = store.read(AUDIT_LOG).filter(~should_overwrite)
        store.publish(
            replace(AUDIT_LOG, retained_df.unionByName(_feed_audit_rows(audited_df)))
        )
    else:
        store.publish(new_audit_rows_write(store, audited_df))
    return filter_by_tables(read_feed_rows(store, AUDIT_LOG), *tables)


@scratch_scope()
def write_alerts(store: Store, feed: DataFrame) -> DataFrame:
    """Append new feed alerts to the outbox and return all stored feed alerts."""
    store.publish(new_alerts_write(store, audit.match_alert_rules(feed)))
    return read_feed_rows(store, ALERT_OUTBOX)


def _feed_audit_rows(audited_df: DataFrame) -> DataFrame:
    origin_cols = {"origin": F.lit(FEED), "source_no": F.col("audit_id")}
    return audit.build_audit_rows(audited_df).withColumns(origin_cols)


def _filter_new_rows(
    store: Store, table: str, df: DataFrame, keys: list[str]
) -> DataFrame:
    if table not in store:
        return df
    return exclude_existing_rows(
        materialize(df.distinct()), read_feed_rows(store, table), keys
    )
