from datetime import date, datetime
from decimal import Decimal

from tests.samples import CUSTOMER, PRODUCT
from tests.support import row_multiset, lookup, collect_tuples
from tillkeeper.plans import auditing, changes, streams
from tillkeeper.sources.store import Store


def make_price_change(old_price, new_price, assigned=("list_price",)):
    return dict(
        old_row=dict(list_price=old_price),
        new_row=dict(list_price=new_price),
        updated_columns=list(assigned),
    )


def test_changes_trigger_expected_alert_types(spark, shop):
    customer_update = dict(table_name=CUSTOMER, old_row={}, new_row={})
    cases = [
        (make_price_change(100, 110), None),
        (make_price_change(100, "110.01"), "PRICE ALERT"),
        (make_price_change(100, "89.99"), "PRICE ALERT"),
        (make_price_change(0, 50), None),
        (make_price_change(100, None), None),
        (make_price_change(100, 500, assigned=["product_name"]), None),
        (dict(old_row={}), "ALERT"),
        (dict(table_name=CUSTOMER), "CRITICAL"),
        (customer_update | dict(updated_columns=["person_id"]), "SECURITY ALERT"),
        (customer_update | dict(updated_columns=["account_number"]), None),
        (dict(table_name=CUSTOMER, new_row={}, updated_columns=["person_id"]), None),
    ]
    feed = [change | dict(seq=n, statement_id=n) for n, (change, _) in enumerate(cases)]
    alert_subjects = lookup(
        auditing.alert_outbox(spark, shop(change_feed=feed)), "statement_id", "subject"
    )
    assert {n: subject.split(":")[0] for n, subject in alert_subjects.items()} == {
        n: alert_type for n, (_, alert_type) in enumerate(cases) if alert_type
    }


def test_alert_outbox_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = row_multiset(auditing.alert_outbox(spark, odd_dir, str(tmp_path)))
    assert (
        row_multiset(auditing.alert_outbox(spark, odd_dir, str(tmp_path)))
        == first_run_rows
    )


def test_audit_log_appends_by_default_and_overwrites_on_start_over(
    spark, shop, tmp_path
):
    def read_audit_ids():
        return sorted(
            collect_tuples(Store(spark, str(tmp_path)).read("audit_log"), "audit_id")
        )

    first_batch_dir = shop(change_feed=[dict(seq=2), dict(seq=3, table_name=CUSTOMER)])
    second_batch_dir = shop(
        change_feed=[dict(seq=1), dict(seq=2), dict(seq=4), dict(seq=4)]
    )
    auditing.audit_customer_changes(spark, first_batch_dir, str(tmp_path))
    for data_dir in (first_batch_dir, second_batch_dir):
        auditing.audit_product_changes(spark, data_dir, str(tmp_path))
    assert read_audit_ids() == [(1,), (2,), (3,), (4,)]

    auditing.audit_product_changes(
        spark, first_batch_dir, str(tmp_path), start_over=True
    )
    assert read_audit_ids() == [(2,), (3,)]


def test_batch_streaming_and_direct_updates_share_audit_log_and_outbox(
    spark, shop, tmp_path
):
    feed = [
        make_price_change(10, 20) | dict(seq=n, statement_id=n) for n in (2, 1, 3, 4)
    ]
    requests = [dict(request_id=n, product_id=1, new_price=100 * n) for n in (1, 2, 3)]
    data_dir = shop(products=[dict(product_id=1)], price_requests=requests)
    store_dir = str(tmp_path)

    def run_audit_plans(feed_rows, *plans, **options):
        for plan in plans:
            assert plan(
                spark, shop(change_feed=feed_rows), store_dir, **options
            ).count() == len(feed_rows)

    run_audit_plans(feed[:1], auditing.audit_product_changes, auditing.alert_outbox)
    changes.update_product_prices(spark, data_dir, store_dir)
    run_audit_plans(feed[:3], streams.stream_audit, streams.stream_alerts)
    changes.scale_product_prices(
        spark, data_dir, store_dir, condition="true", factor=2, user="ops"
    )
    run_audit_plans(feed, auditing.audit_product_changes, auditing.alert_outbox)

    audit_trail = lookup(
        auditing.audit_trail(spark, store_dir), "audit_id", "origin", "source_no"
    )
    source_numbers = {"feed": (1, 2, 3, 4), "request": (1, 2, 3), "statement": (1,)}
    assert sorted(audit_trail.values()) == [
        (origin, n) for origin in source_numbers for n in source_numbers[origin]
    ]
    assert Store(spark, store_dir).read("alert_outbox").count() == len(audit_trail)
    assert collect_tuples(
        auditing.recent_audit(spark, store_dir, 2), "action_user", "source_no"
    ) == [
        ("ops", 1),
        ("clerk", 4),
    ]

    run_audit_plans(feed[:1], auditing.audit_product_changes, start_over=True)
    assert auditing.audit_trail(spark, store_dir).count() == 5


def test_recent_audit_deduplicates_before_limit(spark, shop):
    feed = [dict(seq=n, action_ts=datetime(2014, 7, 1 + n // 10)) for n in range(200)]
    recent_df = auditing.recent_audit(
        spark, shop(change_feed=feed + [feed[-1]] * 100), count=15
    )
    assert collect_tuples(recent_df, "audit_id") == [(n,) for n in range(199, 184, -1)]


def test_product_reinserted_at_same_price_starts_new_version(spark, shop):
    row_images = [dict(list_price=10), None, dict(list_price=10), dict(list_price=12)]
    data_dir = shop(
        products=[dict(product_id=1, list_price=10)],
        change_feed=[
            dict(seq=n, new_row=image) for n, image in enumerate(row_images, start=1)
        ],
    )
    history_df = auditing.product_price_history(spark, data_dir)
    assert lookup(history_df, "version_no", "list_price", "from_seq", "to_seq") == {
        1: (10, None, 2),
        2: (10, 3, 4),
        3: (12, 4, None),
    }


def test_statements_are_classified_by_row_images(spark, shop):
    feed = [
        dict(seq=1, statement_id=1, record_id=1, new_row={}),
        dict(seq=2, statement_id=1, record_id=1, old_row={}, action_ts="2014-07-01"),
        dict(seq=3, statement_id=2, new_row={}, updated_columns=["b", None, "Z", "b"]),
        dict(seq=4, statement_id=2, table_name=CUSTOMER),
    ]
    first_ts = datetime(2014, 7, 1)
    second_ts = datetime(2014, 7, 2)
    assert sorted(
        collect_tuples(auditing.classify_statements(spark, shop(change_feed=feed * 2)))
    ) == [
        (1, PRODUCT, "UPDATE", 1, 1, 1, first_ts, ""),
        (2, PRODUCT, "INSERT", 1, 0, 1, second_ts, "Z,b"),
        (2, CUSTOMER, "DELETE", 0, 0, 1, second_ts, ""),
    ]


def test_price_alert_review_lists_large_changes_with_units_sold(spark, shop):
    price_changes = [
        make_price_change(100, 110),
        make_price_change(100, "110.01"),
        make_price_change(0, 50),
        make_price_change(3, 1) | dict(record_id=2),
    ]
    data_dir = shop(
        change_feed=[change | dict(seq=n) for n, change in enumerate(price_changes)]
        * 2,
        order_details=[dict(sales_order_id=1, order_qty=4)] * 2,
    )
    review_df = auditing.price_alert_review(spark, data_dir)
    assert lookup(review_df, "seq", "product_id", "change_pct", "units_sold") == {
        1: (1, Decimal("10.01"), 8),
        3: (2, Decimal("-66.67"), 0),
    }


def test_distinguishes_assigned_from_changed_columns(spark, shop):
    update = dict(
        seq=1,
        table_name=CUSTOMER,
        updated_columns=["person_id", "territory_id"],
        old_row=dict(person_id=7, account_number="AC"),
        new_row=dict(person_id=7, store_id=3, account_number="AC"),
    )
    insert = dict(seq=2, table_name=CUSTOMER, new_row=dict(store_id=1))
    changes_df = auditing.customer_column_changes(
        spark, shop(change_feed=[update, update, insert])
    )
    assert lookup(
        changes_df, "column_name", "old_value", "new_value", "assigned", "changed"
    ) == {
        "person_id": ("7", "7", True, False),
        "store_id": (None, "3", False, True),
        "territory_id": (None, None, True, False),
    }


def test_activity_is_counted_per_day_user_and_table(spark, shop):
    feed = [
        dict(seq=1, statement_id=1, record_id=1, new_row={}),
        dict(seq=2, statement_id=2, record_id=1, old_row={}, new_row={}),
        dict(seq=3, statement_id=2, record_id=2, old_row={}, new_row={}),
        dict(
            seq=4, statement_id=2, record_id=2, action_ts="2014-07-01 23:59:59.999999"
        ),
    ]
    assert sorted(
        collect_tuples(
            auditing.audit_activity_by_user(spark, shop(change_feed=feed * 2))
        )
    ) == [
        (date(2014, 7, 1), "clerk", PRODUCT, 0, 0, 1, 1, 1, 1),
        (date(2014, 7, 2), "clerk", PRODUCT, 1, 2, 0, 2, 2, 2),
    ]
