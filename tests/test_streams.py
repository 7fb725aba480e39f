"""Test that streaming results match batch results regardless of arrival order or restarts."""

import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import LOOKUPS
from tests.support import (
    assert_matches_sql,
    database,
    failing_once,
    lookup,
    track_rows_moved,
    settings,
    get_reference_sql,
    collect_tuples,
)
from tillkeeper.jobs.auditing import read_feed_rows
from tillkeeper.plans import streams
from tillkeeper.plans.changes_sql import VALIDATED_PRICES
from tillkeeper.sources import files
from tillkeeper.sources.store import Store
from tillkeeper.sources.tables import read_table, stream_table
from tillkeeper.streaming import sink, watches

SOURCES = {
    streams.stream_audit: "change_feed",
    streams.stream_standby_replica: "change_feed",
    streams.stream_refused_access: "query_log",
    streams.stream_long_running_queries: "query_log",
    streams.stream_price_updates: "price_requests",
    streams.stream_monthly_sales: "order_headers",
}


class IncrementalSource:
    """A copy of the input data with one table split round-robin into incrementally added files."""

    def __init__(self, source_dir: str, table: str, work_dir: Path, num_parts: int = 2):
        ignore = shutil.ignore_patterns(f"{table}.parquet")
        self.data_dir = str(
            shutil.copytree(source_dir, work_dir / "data", ignore=ignore)
        )
        self.store = str(work_dir / "store")
        self._inbox = Path(self.data_dir, f"{table}.parquet")
        self._inbox.mkdir()
        rows = pq.read_table(Path(source_dir, f"{table}.parquet"))
        self._parts = [
            rows.take(list(range(i, len(rows), num_parts))) for i in range(num_parts)
        ]

    def next_part(self):
        staging_path = self._inbox / ".draft"
        pq.write_table(self._parts.pop(), staging_path)
        staging_path.rename(self._inbox / f"part-{len(self._parts)}.parquet")

    def run(self, spark, plan):
        return plan(spark, self.data_dir, self.store)


def deliver_with_failures(spark, file_source, plan):
    """Process both parts, injecting a failure just after the second is published, then restart.

    Return the results after the first part and after the restart.
    """
    publish = Store.publish

    def publish_then_fail(store, *writes, notes=None):
        publish(store, *writes, notes=notes)
        raise OSError("stopped before Spark could record the batch")

    file_source.next_part()
    partial_df = file_source.run(spark, plan)
    file_source.next_part()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", publish_then_fail)
        file_source.run(spark, plan)
    return partial_df, file_source.run(spark, plan)


@pytest.mark.parametrize("plan", SOURCES)
def test_final_table_matches_batch_result(spark, odd_dir, tmp_path, plan):
    _, result = deliver_with_failures(
        spark, IncrementalSource(odd_dir, SOURCES[plan], tmp_path), plan
    )
    assert_matches_sql(result, get_reference_sql(plan), odd_dir)


def test_batch_is_replayed_after_failure_before_publish(
    spark, odd_dir, tmp_path, monkeypatch
):
    fold = sink.fold_appends
    monkeypatch.setattr(
        sink, "fold_appends", lambda store, table: fold(store, table, fan_in=2)
    )
    plan = streams.stream_audit
    file_source = IncrementalSource(odd_dir, "change_feed", tmp_path)
    assert file_source.run(spark, plan).isEmpty()
    file_source.next_part()
    with failing_once(files, "create_text"), pytest.raises(StreamingQueryException):
        file_source.run(spark, plan)
    file_source.next_part()
    assert_matches_sql(file_source.run(spark, plan), get_reference_sql(plan), odd_dir)
    assert len(Store(spark, file_source.store).segments("audit_log")) == 1


def test_running_stream_ingests_new_files(spark, odd_dir, tmp_path):
    file_source = IncrementalSource(odd_dir, "change_feed", tmp_path)
    store = Store(spark)
    feed_df = stream_table(spark, file_source.data_dir, "change_feed")
    query = watches.audit_changes(feed_df, store, every="200 milliseconds")
    try:
        for version in (1, 2):
            file_source.next_part()
            deadline = time.monotonic() + 120
            while store.version < version and time.monotonic() < deadline:
                query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        read_feed_rows(store, "audit_log"),
        get_reference_sql(streams.stream_audit),
        odd_dir,
    )


def test_statement_split_across_batches_emits_each_alert_once(spark, odd_dir, tmp_path):
    plan = streams.stream_alerts
    file_source = IncrementalSource(odd_dir, "change_feed", tmp_path)
    _, result = deliver_with_failures(spark, file_source, plan)
    expected_sql = f"SELECT * EXCLUDE (alert_ts) FROM ({get_reference_sql(plan)})"
    assert_matches_sql(result.drop("alert_ts"), expected_sql, odd_dir)


def test_onboarding_deduplicates_emails_and_keeps_ids_stable(spark, odd_dir, tmp_path):
    plan = streams.stream_customer_onboarding
    file_source = IncrementalSource(odd_dir, "customer_requests", tmp_path)
    partial_ids, final_ids = (
        lookup(result, "email_key", "customer_id")
        for result in deliver_with_failures(spark, file_source, plan)
    )
    assert final_ids.keys() == {
        row[0] for row in database(odd_dir).execute(get_reference_sql(plan)).fetchall()
    }
    assert partial_ids.items() < final_ids.items()

    store = Store(spark, file_source.store)
    max_id = (
        read_table(spark, odd_dir, "customer_accounts")
        .agg(F.max("customer_id"))
        .first()[0]
    )
    created_df = store.read("customer_accounts").filter(F.col("customer_id") > max_id)
    joined_df = created_df.join(
        store.read("persons"), F.col("person_id") == F.col("business_entity_id")
    )
    assert sorted(lookup(joined_df, "customer_id", "person_id")) == sorted(
        final_ids.values()
    )
    request_count = read_table(spark, odd_dir, "customer_requests").distinct().count()
    assert store.read("rejected_customer_requests").count() == request_count - len(
        final_ids
    )


def test_invalid_price_requests_are_stored_with_rejection_reason(
    spark, odd_dir, tmp_path
):
    streams.stream_price_updates(spark, odd_dir, str(tmp_path))
    invalid_df = Store(spark, str(tmp_path)).read("invalid_price_requests")
    expected_sql = (
        f"SELECT request_id, fault FROM ({VALIDATED_PRICES}) WHERE fault NOT NULL"
    )
    assert_matches_sql(invalid_df.select("request_id", "fault"), expected_sql, odd_dir)


def test_late_update_does_not_restore_deleted_row(spark, shop, tmp_path):
    data_dir = shop(
        products=[dict(product_id=n) for n in range(100)],
        change_feed=[dict(seq=1, new_row=dict(list_price=5)), dict(seq=2)],
    )
    file_source = IncrementalSource(data_dir, "change_feed", tmp_path)
    for _ in range(2):
        file_source.next_part()
        standby_df = file_source.run(spark, streams.stream_standby_replica)
    assert sorted(collect_tuples(standby_df, "record_id")) == [
        (n,) for n in range(100) if n != 1
    ]


@pytest.mark.parametrize(
    ("plan", "source", "changed"),
    [
        (streams.stream_standby_replica, "change_feed", "list_price = 7"),
        (streams.stream_price_updates, "price_requests", "list_price = 7"),
        (
            streams.stream_customer_onboarding,
            "customer_requests",
            "customer_id >= 20000",
        ),
    ],
)
def test_small_batch_does_not_rewrite_or_shuffle_table(
    spark, shop, tmp_path, plan, source, changed
):
    table_ids, batch_ids = range(20_000), range(6)
    # The email addresses are synthetic.
    data_dir = shop(
        lookups=LOOKUPS,
        products=[dict(product_id=n, product_name=f"Bell {n}") for n in table_ids],
        persons=[
            dict(business_entity_id=n, emails=[f"{n}@x.example"]) for n in table_ids
        ],
        customer_accounts=[dict(customer_id=n) for n in table_ids],
        change_feed=[
            dict(seq=n, record_id=n, new_row=dict(list_price=7)) for n in batch_ids
        ],
        price_requests=[
            dict(request_id=n, product_name=f"bell {n}", new_price=7) for n in batch_ids
        ],
        customer_requests=[
            dict(request_id=n, email_address=f"{n}@y.example") for n in batch_ids
        ],
    )
    file_source = IncrementalSource(data_dir, source, tmp_path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for _ in range(2):
            file_source.next_part()
            with track_rows_moved(spark) as rows_moved:
                result = file_source.run(spark, plan)
    assert 0 < max(rows_moved) < 100
    assert result.filter(changed).count() == len(batch_ids)
