"""Tests for layout builds, compaction and refreshes, and for the weekly maintenance job."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    row_multiset,
    database,
    failing_once,
    bind_sql_arguments,
    lookup,
    physical_plan,
    get_reference_sql,
    stopped_in,
    collect_tuples,
)
from tillkeeper.jobs import backups, layouts, weekly
from tillkeeper.plans import reports, upkeep
from tillkeeper.sources import files
from tillkeeper.sources.database import Database
from tillkeeper.sources.schemas import PRODUCTS
from tillkeeper.sources.store import SEGMENT_COLUMN, Store, replace
from tillkeeper.sources.tables import read_sales_tables, read_tables

BY_KEY = layouts.Layout("by_key", "numbers", "id", ("key",))
TUNED_REPORTS = [
    reports.orders_in_range,
    reports.product_search,
    reports.salesperson_revenue,
    reports.repeat_customers,
]


def write_segments(spark, overlapping):
    """Write ten segments of ten ascending keys; those in `overlapping` overlap the previous one."""
    segment_id = F.floor(F.col("id") / 10)
    is_overlap_row = segment_id.isin(overlapping) & (F.col("id") % 10 == 0)
    df = spark.range(100, numPartitions=1).withColumns(
        {
            "key": F.col("id") - F.when(is_overlap_row, 5).otherwise(0),
            SEGMENT_COLUMN: segment_id,
        }
    )
    store = Store(spark)
    store.publish(replace(BY_KEY.name, df))
    return store


@pytest.mark.parametrize(
    ("overlapping", "action", "untouched"),
    [
        ([3], "NONE", "0123456789"),
        ([1, 7], "REORGANIZE", "234589"),
        ([1, 4, 7], "REBUILD", ""),
    ],
)
def test_compaction_rewrites_only_required_segments(
    spark, overlapping, action, untouched
):
    store = write_segments(spark, overlapping)
    rows = row_multiset(store.read(BY_KEY.name))
    segments = store.segments(BY_KEY.name)
    result = layouts.compact(store, BY_KEY)
    assert (result.action, result.percent) == (action, 10 * len(overlapping))
    assert row_multiset(store.read(BY_KEY.name)) == rows
    assert dict(segments.items() & store.segments(BY_KEY.name).items()).keys() == set(
        untouched
    )

    version = store.version
    rerun_result = layouts.compact(store, BY_KEY)
    assert (rerun_result.action, rerun_result.percent) == (
        "NONE",
        10 if action == "NONE" else 0,
    )
    assert store.version == version


def test_inspection_counts_rows_out_of_order_within_and_across_files(spark):
    store = write_segments(spark, [1, 7])
    assert collect_tuples(layouts.inspect_layout(store, BY_KEY, "id")) == [
        ("by_key", 100, 98, 4950, 2, 0)
    ]
    descending_df = spark.range(5, numPartitions=1).withColumn(
        "key", F.nullif(-F.col("id"), F.lit(-4))
    )
    store.publish(replace(BY_KEY.name, descending_df))
    assert collect_tuples(
        layouts.inspect_layout(store, BY_KEY, "id"), "misplaced_rows"
    ) == [(4,)]


def test_partially_written_layouts_are_rebuilt_and_used_by_reports(spark, odd_dir):
    store = Store(spark)
    tables = read_sales_tables(spark, odd_dir)
    with stopped_in(files, "create_text"):
        layouts.build_missing_layouts(store, tables)
    for _ in range(2):
        layouts.build_missing_layouts(store, tables)
    assert store.version == 1

    for report in TUNED_REPORTS:
        result_df = bind_sql_arguments(report)(
            spark, odd_dir, layout_store=store.location
        )
        assert any("/tables/IX_" in path for path in result_df.inputFiles())
        assert_matches_sql(result_df, get_reference_sql(report), odd_dir, ordered=True)
    by_date_df = bind_sql_arguments(reports.orders_in_range)(
        spark, odd_dir, layout_store=store.location
    )
    assert "GreaterThanOrEqual(order_day,2013-01-01)" in physical_plan(by_date_df)
    by_name_df = reports.product_search(spark, odd_dir, layout_store=store.location)
    assert "StringStartsWith(lower_name,mountain)" in physical_plan(by_name_df)


def test_layouts_limit_rows_scanned_by_reports(spark, medium_dir, tmp_path):
    gain_df = bind_sql_arguments(reports.measure_layout_gain)(
        spark, medium_dir, str(tmp_path)
    )
    metrics = lookup(
        gain_df, "report_name", "report_rows", "report_total", "table_rows", "rows_read"
    )
    cases = [
        ("total_due", "year(order_date) = 2013", "order_headers"),
        ("list_price", "product_name ILIKE 'mountain%'", "products"),
        ("total_revenue", "sales_person_id IS NOT NULL", "order_headers"),
        ("total_spent", "true", "order_headers"),
    ]
    for report, (amount_col, leading_key_filter, table) in zip(
        TUNED_REPORTS, cases, strict=True
    ):
        totals_sql = (
            f"SELECT count(*), sum({amount_col}) FROM ({get_reference_sql(report)})"
        )
        counts_sql = (
            f"SELECT count(*), count(*) FILTER ({leading_key_filter}) FROM {table}"
        )
        *expected, matching_rows = (
            database(medium_dir)
            .execute(f"FROM ({totals_sql}), ({counts_sql})")
            .fetchone()
        )
        report_rows, total, table_rows, rows_read = metrics[report.__name__]
        assert [report_rows, total, table_rows] == expected
        assert (
            report_rows <= rows_read <= min(table_rows, matching_rows + table_rows / 4)
        )
        stored_df = Store(spark, str(tmp_path)).read(report.__name__)
        assert_matches_sql(stored_df, get_reference_sql(report), medium_dir)


def test_empty_layouts_report_zero_metrics(spark, empty_dir):
    gain_df = reports.measure_layout_gain(spark, empty_dir)
    assert collect_tuples(gain_df.drop("report_name")) == [(0, 0, 0, 0)] * 4


def test_new_orders_are_appended_to_layouts_and_sorted_by_weekly_job(
    spark, shop, tmp_path
):
    orders = [
        dict(sales_order_id=n, customer_id=customer_id)
        for n, customer_id in enumerate([1, 9, 5])
    ]
    initial_dir = shop(order_headers=orders[:2])
    updated_dir = shop(order_headers=orders)
    store_dir = str(tmp_path)
    layouts.build_missing_layouts(
        Store(spark, store_dir), read_sales_tables(spark, initial_dir)
    )
    assert collect_tuples(
        upkeep.extend_order_layouts(spark, updated_dir, store_dir)
    ) == [(1, 1, 1)]

    report_df = upkeep.run_weekly_maintenance(spark, updated_dir, store_dir).filter(
        "step_name = 'upkeep'"
    )
    assert sorted(collect_tuples(report_df, "subject", "amount")) == [
        ("NONE", 0),
        ("REBUILD", 1),
    ]
    by_customer_df = Store(spark, store_dir).read(layouts.ORDERS_BY_CUSTOMER.name)
    assert collect_tuples(by_customer_df, "customer_id") == [(1,), (5,), (9,)]
    assert row_multiset(
        upkeep.run_weekly_maintenance(spark, updated_dir, store_dir)
    ) >= row_multiset(report_df)


def test_merge_changes_rewrites_only_affected_segments(spark, shop):
    data_dir = shop(
        products=[
            dict(product_id=n, product_name=name) for n, name in enumerate("bcdefghijk")
        ],
        change_feed=[
            dict(seq=1, record_id=9, new_row=dict(product_name="a", list_price=1)),
            dict(seq=2, record_id=20, new_row=dict(product_name="ff", list_price=1)),
            dict(seq=3, record_id=8),
        ],
    )
    products_df, feed_df = read_tables(spark, data_dir, "products", "change_feed")
    store = Store(spark)
    layout = layouts.PRODUCTS_BY_NAME
    segmented_df = layout.project(products_df).withColumn(
        SEGMENT_COLUMN, F.floor(F.col("product_id") / 2)
    )
    store.publish(replace(layout.name, segmented_df))
    for _ in range(2):
        layouts.merge_changes(store, layout, feed_df, PRODUCTS)

    names = sorted(
        name for (name,) in collect_tuples(store.read(layout.name), "product_name")
    )
    assert names == ["a", "b", "c", "d", "e", "f", "ff", "g", "h", "i"]
    assert (store.version, store.segments(layout.name).keys() & set("01234")) == (
        2,
        {"1", "3"},
    )
    assert collect_tuples(
        layouts.inspect_layout(store, layout, "list_price"), "misplaced_rows"
    ) == [(0,)]


def test_refresh_applies_late_changes_without_overwriting_newer_changes(
    spark, shop, tmp_path
):
    products = [
        dict(product_id=n, product_name="Mountain", list_price=200)
        for n in (1, 2, 3, 4)
    ]
    feed = [
        dict(seq=seq, record_id=key)
        | dict(new_row=price and dict(product_name="Mountain", list_price=price))
        for seq, key, price in (
            (5, 1, 500),
            (6, 2, None),
            (1, 1, 101),
            (2, 2, 102),
            (3, 3, 300),
        )
    ]
    for received_changes in (feed[:2], [*feed, dict(seq=9, record_id=4)]):
        data_dir = shop(products=products, change_feed=received_changes)
        result_df = upkeep.refresh_product_layout(
            spark, data_dir, str(tmp_path), batches=1
        )
    assert lookup(result_df, "product_id", "list_price") == {1: 500, 3: 300}


def test_weekly_job_retries_resumes_and_preserves_last_good_backup(
    spark, shop, tmp_path
):
    data_dir = shop(
        order_headers=[dict(sales_order_id=1, customer_id=404)],
        order_details=[dict(sales_order_id=1)] * 2,
    )
    store = write_segments(spark, [1, 7])
    tables = Database(spark, data_dir)
    backup_dir = str(tmp_path / "weekly")
    backups.back_up_full(Database(spark, data_dir, ["order_headers"]), backup_dir)

    with failing_once(weekly, "compact"), stopped_in(backups, "row_counts"):
        weekly.run_weekly_maintenance(
            store, tables, [BY_KEY], backup_dir, date(2014, 7, 1)
        )
    assert backups.open_backup(spark, backup_dir, "full").notes["row_counts"] == {
        "order_headers": 1
    }

    reopened = Store(spark, store.location)
    report_df = weekly.run_weekly_maintenance(
        reopened, tables, [BY_KEY], backup_dir, date(2014, 7, 2)
    )
    assert sorted(collect_tuples(report_df.filter("amount > 0"))) == [
        (1, "integrity", "lines_without_product", 2),
        (1, "integrity", "orders_without_account", 1),
        (2, "upkeep", "REORGANIZE", 2),
        (3, "backup", "order_details", 2),
        (3, "backup", "order_headers", 1),
    ]
    assert layouts.measure(reopened, BY_KEY).percent == Decimal(0)
    history_df = upkeep.get_job_history(spark, store.location).filter(
        "started_at <= ended_at"
    )
    assert collect_tuples(history_df, "step_name", "outcome") == [
        ("integrity", "succeeded"),
        ("upkeep", "failed"),
        ("upkeep", "succeeded"),
        ("backup", "failed"),
        ("backup", "succeeded"),
    ]
