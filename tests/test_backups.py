from datetime import datetime

import pytest

from tests.samples import CUSTOMER, DEFAULT_DATE, COLUMN_DEFAULTS, LOOKUPS
from tests.support import (
    assert_matches_sql,
    row_multiset,
    bind_sql_arguments,
    lookup,
    rows_read,
    get_reference_sql,
    stopped_in,
    collect_tuples,
    written_plans,
)
from tillkeeper.jobs import backups
from tillkeeper.jobs.incremental import fold_appends
from tillkeeper.operators.integrity import compare_copy
from tillkeeper.plans import changes, recovery
from tillkeeper.sources import files
from tillkeeper.sources.database import Database
from tillkeeper.sources.store import Store, append, replace
from tillkeeper.sources.tables import read_table


@pytest.fixture
def repriced(spark, shop):
    """Return a database with one product and a feed in which change n sets its price to n."""
    feed = [dict(seq=n, new_row=dict(list_price=n)) for n in range(1, 7)]
    data_dir = shop(products=[dict(product_id=1)], change_feed=feed)
    return Database(spark, data_dir)


def make_live_database(spark, **tables):
    """Publish the given tables to a new store and return it as a live database."""
    store = Store(spark)
    store.publish(*(replace(*table) for table in tables.items()))
    return Database(spark, store.location)


def test_backup_is_invalid_until_complete_and_requires_explicit_overwrite(
    spark, tmp_path
):
    location = str(tmp_path / "nightly")
    with stopped_in(files, "create_text"):
        backups.back_up_full(make_live_database(spark, t=spark.range(1)), location)
    with pytest.raises(backups.BackupError, match="no complete full backup"):
        backups.open_backup(spark, location, "full")

    backups.back_up_full(
        make_live_database(spark, t=spark.range(2), u=spark.range(0)), location
    )
    with pytest.raises(backups.BackupError, match="already holds"):
        backups.back_up_full(make_live_database(spark, t=spark.range(3)), location)
    metadata = backups.open_backup(spark, location, "full").notes
    assert (metadata["name"], metadata["row_counts"]) == ("nightly", {"t": 2, "u": 0})

    backups.back_up_full(
        make_live_database(spark, t=spark.range(3)), location, overwrite=True
    )
    target = Store(spark)
    backups.restore(target, location)
    assert (target.tables, target.read("t").count()) == (["t"], 3)


def test_backup_counts_rows_without_a_second_scan(spark, tmp_path):
    database = make_live_database(spark, t=spark.range(5000), u=spark.range(3000))
    conf_before = spark.conf.getAll
    with rows_read(spark) as read_counts:
        backup = backups.back_up_full(database, str(tmp_path))
    assert backup.notes["row_counts"] == {"t": 5000, "u": 3000}
    assert 8000 <= sum(read_counts) < 9000
    assert spark.conf.getAll == conf_before


def test_backup_row_counts_handle_nulls_duplicates_and_empty_segments(spark, tmp_path):
    df = spark.sql("SELECT * FROM VALUES (1), (1), (NULL) AS t(id)")
    store = make_live_database(spark, none=df.limit(0), once=df, twice=df).store
    store.publish(append("none", df.limit(0)), append("twice", df))
    backup = backups.back_up_full(
        Database(spark, store.location), f"{tmp_path}/día 1+2 %20"
    )
    assert backup.notes["row_counts"] == {"none": 0, "once": 3, "twice": 6}


def test_compare_copy_detects_missing_duplicates_and_reordered_array_nulls(spark):
    # The copy is deliberately corrupted.
    source_df = spark.sql(
        "VALUES (1, array('a', NULL)), (2, NULL), (2, NULL), (3, array())"
    )
    copy_df = spark.sql("VALUES (1, array(NULL, 'a')), (2, NULL), (3, array())")
    assert collect_tuples(compare_copy(source_df, copy_df)) == [(3, 3, 2, 3)]


def test_restore_requires_a_contiguous_log_chain(spark, repriced, tmp_path):
    chain = [backups.back_up_full(repriced, f"{tmp_path}/full")]
    for watermark in (2, 4, 6):
        chain.append(
            backups.back_up_log(
                repriced, chain[-1], f"{tmp_path}/log_{watermark}", watermark
            )
        )
    full, first, second, third = (backup.location for backup in chain)
    target = Store(spark)
    for logs in ([second], [first, third], [first, second, first], [full]):
        with pytest.raises(backups.BackupError):
            backups.restore(target, full, logs=logs)
    assert target.tables == []

    backups.restore(target, full, logs=[first, second])
    assert collect_tuples(target.read("products"), "list_price") == [(4,)]


def test_differential_restore_requires_its_base_full_backup(spark, repriced, tmp_path):
    full = backups.back_up_full(repriced, f"{tmp_path}/full")
    differential = backups.back_up_differential(
        repriced, full, f"{tmp_path}/diff", mark=3
    )
    assert (differential.notes["full_name"], differential.notes["mark"]) == ("full", 3)
    backups.back_up_full(repriced, full.location, overwrite=True)
    with pytest.raises(backups.BackupError, match="not taken against"):
        backups.restore(Store(spark), full.location, differential.location)


def test_interrupted_log_export_reruns_without_gaps_or_duplicates(
    spark, odd_dir, tmp_path
):
    export = recovery.log_backup
    with stopped_in(files, "create_text", lambda _, path, text: "log_000002" in path):
        bind_sql_arguments(export)(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        bind_sql_arguments(export)(spark, odd_dir, str(tmp_path)),
        get_reference_sql(export),
        odd_dir,
    )

    first_log = backups.open_backup(spark, f"{tmp_path}/log_000001", "log")
    feed_df = read_table(spark, odd_dir, "change_feed").filter(
        f"seq <= {first_log.notes['mark']}"
    )
    assert (first_log.version, row_multiset(first_log.read("changes"))) == (
        1,
        row_multiset(feed_df.distinct()),
    )


def test_interrupted_restore_can_be_rerun_from_any_differential(
    spark, odd_dir, tmp_path
):
    restore = recovery.restore_database
    dirs = (f"{tmp_path}/backups", f"{tmp_path}/restored")
    with stopped_in(files, "create_text", lambda _, path, text: "/restored/" in path):
        restore(spark, odd_dir, *dirs)
    assert Store(spark, dirs[1]).tables == []

    for taken_at in (datetime(2000, 1, 1), datetime(2030, 1, 1)):
        assert_matches_sql(
            restore(spark, odd_dir, *dirs, taken_at),
            get_reference_sql(restore),
            odd_dir,
        )


def test_point_in_time_restore_applies_cutoff_in_commit_order(spark, shop):
    action_dates = {1: "2014-07-16", 2: "2014-07-17", 3: "2014-07-15"}
    feed = [
        dict(seq=n, action_ts=day, new_row=dict(list_price=n))
        for n, day in action_dates.items()
    ]
    restored_df = bind_sql_arguments(recovery.point_in_time_restore)(
        spark, shop(change_feed=feed)
    )
    assert collect_tuples(restored_df, "product_id", "list_price", "last_seq") == [
        (1, 1, 1)
    ]


def test_subsequent_log_backups_handle_new_late_and_duplicate_changes(
    spark, shop, tmp_path
):
    def run_log_backup(*seqs):
        data_dir = shop(
            change_feed=[dict(seq=n, action_ts=datetime(2014, 7, n)) for n in seqs]
        )
        exported_df = recovery.log_backup(
            spark, data_dir, str(tmp_path), (datetime(2014, 7, 4),)
        )
        return lookup(exported_df, "seq", "export_no")

    assert run_log_backup(3, 6) == {3: 1, 6: 2}
    expected = {1: 1, 3: 1, 5: 2, 6: 2, 8: 3}
    assert run_log_backup(3, 6, 8, 5, 1, 1, 6) == expected
    assert run_log_backup(8, 9) == expected | {9: 4}
    assert run_log_backup(8, 9) == expected | {9: 4}
    assert len(list(tmp_path.iterdir())) == 4


def test_differential_stores_net_changes_without_a_full_outer_join(
    spark, shop, tmp_path
):
    original = COLUMN_DEFAULTS["products"]
    updated = original | dict(list_price=11)
    events = [
        (1, updated),
        (1, original),
        (2, updated),
        (3, None),
        (8, original),
        (8, None),
        (9, original),
    ]
    feed = [
        dict(seq=n, record_id=key, new_row=row) for n, (key, row) in enumerate(events)
    ]
    after_cutoff = dict(seq=20, record_id=4, action_ts="2014-07-15")
    data_dir = shop(
        products=[dict(product_id=n) for n in (1, 2, 3, 4)],
        change_feed=[*feed, after_cutoff],
    )

    recovery.full_backup(spark, data_dir, str(tmp_path), "sunday", verify=False)
    with written_plans() as plans:
        diff_df = bind_sql_arguments(recovery.differential_backup)(
            spark, data_dir, str(tmp_path)
        )
    assert lookup(diff_df, "record_id", "change_kind", "list_price") == {
        2: ("changed", 11),
        3: ("removed", None),
        9: ("added", 10),
    }
    assert "FullOuter" not in "".join(plans[spark])

    full, differential = sorted(map(str, tmp_path.iterdir()))
    recovery.restore_backups(spark, full, f"{tmp_path}/restored", differential)
    restored_df = read_table(spark, f"{tmp_path}/restored", "products")
    assert lookup(restored_df, "product_id", "list_price") == {
        1: 10,
        2: 11,
        4: 10,
        9: 10,
    }


def test_restore_requires_only_the_latest_differential(spark, shop):
    events = [
        (1, "07-02", 5),
        (2, "07-03", None),
        (1, "07-09", 6),
        (3, "07-14", 7),
        (1, "07-15", 8),
    ]
    feed = [
        dict(seq=n, table_name=CUSTOMER, record_id=key, action_ts=f"2014-{day}")
        | dict(new_row=store_id and dict(store_id=store_id))
        for n, (key, day, store_id) in enumerate(events)
    ]
    data_dir = shop(
        customer_accounts=[dict(customer_id=n) for n in (0, 1, 2)], change_feed=feed
    )
    restored_df = bind_sql_arguments(recovery.restore_differential)(spark, data_dir)
    assert lookup(restored_df, "customer_id", "store_id") == {0: None, 1: 6, 3: 7}


def test_full_backup_of_different_source_files_is_retaken_or_fully_diffed(
    spark, shop, tmp_path
):
    old_dir, new_dir = (
        shop(products=[dict(product_id=n) for n in range(size)]) for size in (1, 3)
    )
    recovery.full_backup(spark, old_dir, str(tmp_path), "old", verify=False)
    assert recovery.restore_database(spark, new_dir, str(tmp_path)).count() == 3
    diff_df = recovery.differential_backup(
        spark, new_dir, str(tmp_path), full_name="old"
    )
    assert lookup(diff_df, "record_id", "change_kind") == {1: "added", 2: "added"}


def test_backup_chain_restores_a_store_modified_by_jobs(spark, shop, tmp_path):
    data_dir = shop(
        lookups=LOOKUPS,
        products=[dict(product_id=n) for n in (1, 2)],
        customer_accounts=[dict(customer_id=1)],
        order_headers=[dict(sales_order_id=1)],
        # Synthetic email address.
        customer_requests=[dict(request_id=1, email_address="a@x.y")],
    )
    live_dir, backup_dir, copy_dir = (
        f"{tmp_path}/{name}" for name in ("live", "backups", "copy")
    )
    changes.scale_product_prices(spark, data_dir, live_dir, condition="true", factor=2)
    recovery.full_backup(spark, live_dir, backup_dir, "full", verify=False)
    changes.archive_inactive_customers(spark, data_dir, live_dir, preview=False)
    recovery.log_backup(spark, live_dir, backup_dir)
    changes.scale_product_prices(
        spark, data_dir, live_dir, condition="product_id = 2", factor=3
    )
    diff_df = recovery.differential_backup(spark, live_dir, backup_dir)
    assert lookup(diff_df, "record_id", "change_kind") == {1: "removed", 2: "changed"}
    changes.onboard_customers(spark, data_dir, live_dir)
    exported_df = recovery.log_backup(spark, live_dir, backup_dir)
    assert lookup(exported_df, "seq", "export_no") == {3: 1, 4: 2, 5: 2}

    full, differential, *logs = sorted(map(str, (tmp_path / "backups").iterdir()))
    recovery.restore_backups(spark, full, copy_dir, differential, logs[1:])
    mismatches = lookup(
        recovery.verify_copy(spark, live_dir, copy_dir), "table_name", "mismatched_rows"
    )
    assert mismatches == dict.fromkeys(Store(spark, live_dir).tables, 0)
    assert recovery.verify_change_log(spark, copy_dir).isEmpty()
    assert collect_tuples(
        recovery.undelete_customers(spark, copy_dir), "customer_id"
    ) == [(1,)]
    with pytest.raises(backups.BackupError, match="another database"):
        recovery.log_backup(spark, copy_dir, backup_dir)


def test_log_export_shuffles_to_deduplicate_only_when_duplicates_are_possible(
    spark, shop, tmp_path
):
    data_dir = shop(products=[dict(product_id=n) for n in (1, 1, None)])
    live_dir = f"{tmp_path}/live"
    changes.scale_product_prices(spark, data_dir, live_dir, condition="true", factor=2)
    full = backups.back_up_full(Database(spark, live_dir), f"{tmp_path}/full")
    changes.scale_product_prices(spark, data_dir, live_dir, condition="true", factor=3)
    with written_plans() as plans:
        (live_log,) = backups.export_log(Database(spark, live_dir), str(tmp_path))
    assert "Exchange" not in "".join(plans[spark])
    assert sorted(collect_tuples(live_log.read("changes"), "seq", "record_id")) == [
        (4, None),
        (5, 1),
        (6, 1),
    ]

    restored = Store(spark)
    backups.restore(restored, full.location, logs=[live_log.location] * 2)
    assert restored.read("change_log").count() == 9
    (restored_log,) = backups.export_log(
        Database(spark, restored.location), f"{tmp_path}/restored"
    )
    assert sorted(collect_tuples(restored_log.read("changes"), "seq")) == [
        (seq,) for seq in range(1, 7)
    ]


def test_log_backups_track_segment_appends_and_compaction(spark, tmp_path):
    store = make_live_database(spark, t=spark.range(1)).store
    full = backups.back_up_full(Database(spark, store.location), f"{tmp_path}/full")
    for n in (1, 2, 3):
        store.publish(append("t", spark.range(n, n + 1)))
        fold_appends(store, "t", fan_in=3)
        exports = backups.export_log(Database(spark, store.location), str(tmp_path))
    logs = [export.location for export in exports]
    restored = Store(spark)
    with pytest.raises(backups.BackupError, match="missing from the chain"):
        backups.restore(restored, full.location, logs=logs[2:])

    backups.restore(restored, full.location, logs=logs[:1])
    with pytest.raises(backups.BackupError, match="differs"):
        backups.check_tables_equal(restored, Database(spark, store.location))
    backups.restore(restored, full.location, logs=logs)
    assert sorted(collect_tuples(restored.read("t"))) == [(0,), (1,), (2,), (3,)]


def test_verify_change_log_detects_missing_updates_deletes_and_inserts(spark, shop):
    original = COLUMN_DEFAULTS["products"]
    updated = original | dict(list_price=11)
    events = [
        (1, original, updated),
        (1, original, updated),
        (2, None, original),
        (3, original, None),
    ]
    feed = [
        dict(seq=n, record_id=key, old_row=old, new_row=new)
        for n, (key, old, new) in enumerate(events)
    ]
    data_dir = shop(products=[dict(product_id=n) for n in (1, 2)], change_feed=feed * 2)
    assert lookup(
        recovery.verify_change_log(spark, data_dir), "seq", "previous_seq", "problem"
    ) == {
        1: (0, "missing_update"),
        2: (None, "missing_delete"),
        3: (None, "missing_insert"),
    }


def test_undelete_recovers_only_currently_deleted_customers_with_orders(spark, shop):
    row_image = dict(store_id=4, modified_date=DEFAULT_DATE)
    events = [
        (1, row_image, None),
        (2, row_image, None),
        (2, None, row_image),
        (3, row_image, None),
    ]
    data_dir = shop(
        change_feed=[
            dict(seq=n, table_name=CUSTOMER, record_id=key, old_row=old, new_row=new)
            for n, (key, old, new) in enumerate(events)
        ],
        order_headers=[dict(sales_order_id=n, customer_id=n % 2 + 1) for n in range(3)],
    )
    assert collect_tuples(recovery.undelete_customers(spark, data_dir)) == [
        (1, None, 4, None, None, None, DEFAULT_DATE, "clerk", datetime(2014, 7, 2), 2)
    ]
