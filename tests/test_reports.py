"""Tests for reports: hand-computed results, Parquet predicate pushdown and column pruning."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    bind_sql_arguments,
    lookup,
    physical_plan,
    get_reference_sql,
    stopped_in,
    collect_tuples,
)
from tillkeeper.jobs import sales_totals
from tillkeeper.plans import reports
from tillkeeper.sources.store import Store
from tillkeeper.sources.tables import read_tables

DATE_RANGE_REPORTS = [
    reports.monthly_sales_report,
    reports.top_products_report,
    reports.salesperson_performance,
]


def test_monthly_sales_aggregates_at_line_or_order_grain(spark, shop):
    data_dir = shop(
        order_headers=[
            dict(sales_order_id=1, total_due=100, order_date="2013-12-01"),
            dict(
                sales_order_id=2, total_due=50, order_date="2013-12-31 23:59:59.999999"
            ),
            dict(sales_order_id=3, total_due=70, order_date="2013-12-02"),
            dict(sales_order_id=4, total_due=9, order_date="2014-01-01"),
        ],
        order_details=[
            dict(sales_order_id=order_id) for order_id in (1, 1, 1, 2, 4, 99)
        ],
    )
    columns = "month_name", "total_orders", "total_revenue", "avg_order_value"
    by_line_df = bind_sql_arguments(reports.monthly_sales_report)(spark, data_dir)
    by_order_df = bind_sql_arguments(reports.monthly_sales_report)(
        spark, data_dir, grain="order"
    )
    ytd_df = reports.monthly_sales_report(
        spark, data_dir, run_time=datetime(2014, 1, 1, 0, 5)
    )
    assert collect_tuples(by_line_df, *columns) == [
        ("December", 2, 350, Decimal("87.5"))
    ]
    assert collect_tuples(by_order_df, *columns) == [("December", 2, 150, 75)]
    assert collect_tuples(ytd_df, *columns) == [("January", 1, 9, 9)]


@pytest.mark.parametrize("report", DATE_RANGE_REPORTS)
def test_rejects_start_date_after_end_date(spark, empty_dir, report):
    with pytest.raises(ValueError, match="after end"):
        report(spark, empty_dir, start=date(2013, 5, 2), end=date(2013, 5, 1))


@pytest.mark.parametrize("report", DATE_RANGE_REPORTS)
def test_default_date_range_is_derived_from_run_time(spark, tiny_dir, report):
    run_time = datetime(2014, 3, 16, 9)
    year_start = date(2014, 1, 1)
    expected = collect_tuples(report(spark, tiny_dir, year_start, run_time.date()))
    assert expected == collect_tuples(report(spark, tiny_dir, run_time=run_time)) != []
    assert expected == collect_tuples(
        report(spark, tiny_dir, year_start, run_time=run_time)
    )


def test_salesperson_performance_handles_ties_and_missing_orders_or_quota(spark, shop):
    data_dir = shop(
        persons=[
            dict(
                business_entity_id=person_id,
                person_type="SP",
                job_title="Rep",
                sales_quota=quota,
            )
            for person_id, quota in enumerate([300, 0, None])
        ],
        order_headers=[
            dict(sales_order_id=n, sales_person_id=n, total_due=100) for n in (0, 1)
        ],
    )
    report_df = bind_sql_arguments(reports.salesperson_performance)(spark, data_dir)
    assert collect_tuples(
        report_df, "sales_rank", "quota_attainment_pct", "avg_order_value"
    ) == [
        (1, Decimal("33.33"), 100),
        (1, None, 100),
        (3, None, 0),
    ]


def test_duplicate_persons_match_on_email_or_phone_but_not_across_fields(spark, shop):
    # Synthetic contact details.
    contacts = {
        5: (["A@x.example "], []),
        3: (["a@x.example"], ["(01) 23"]),
        4: (None, ["0123"]),
        6: (["0123", " "], ["000"]),
        7: ([" a@x.example", " "], ["000", "123"]),
    }
    persons = [
        dict(
            business_entity_id=n,
            emails=emails,
            phones=[dict(phone_number=p) for p in phones],
        )
        for n, (emails, phones) in contacts.items()
    ]
    clusters_df = reports.duplicate_person_clusters(spark, shop(persons=persons))
    assert sorted(collect_tuples(clusters_df)) == [(3, 3, 3), (4, 3, 3), (5, 3, 3)]


def test_date_range_report_pushes_down_filters_and_prunes_columns(
    spark, tiny_dir, cluster_like
):
    plan = physical_plan(
        bind_sql_arguments(reports.monthly_sales_report)(spark, tiny_dir)
    )
    assert "ReadSchema: struct<sales_order_id:bigint,order_qty:int>" in plan
    assert "GreaterThanOrEqual(sales_order_id," in plan
    assert "GreaterThanOrEqual(order_date," in plan


def test_territory_ranking_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "10, Partial" in physical_plan(
        reports.top_products_by_territory(spark, tiny_dir)
    )


def test_late_arriving_order_updates_only_its_month_partition(spark, shop):
    order_dates = {1: "2013-01-05", 2: "2013-02-05", 3: "2013-02-06", 4: "2013-02-07"}
    data_dir = shop(
        order_headers=[
            dict(
                sales_order_id=n,
                order_date=day,
                customer_id=n % 2,
                modified_date=f"2013-03-0{n}",
            )
            for n, day in order_dates.items()
        ],
        order_details=[dict(sales_order_id=n) for n in order_dates],
    )
    store = Store(spark)
    orders_df, lines_df = read_tables(spark, data_dir, "order_headers", "order_details")
    sales_totals.load_orders(
        store, 1, orders_df.filter("sales_order_id <= 2"), lines_df
    )
    january_segments = store.segments("monthly_sales")["2013-01"]
    for load_filter in (
        "sales_order_id = 3",
        "sales_order_id > 2",
        "sales_order_id > 2",
    ):
        sales_totals.load_orders(store, 2, orders_df.filter(load_filter), lines_df)

    columns = (
        "sales_month",
        "total_orders",
        "unique_customers",
        "first_load",
        "last_load",
    )
    assert lookup(store.read("monthly_sales"), *columns) == {
        1: (1, 1, 1, 1),
        2: (3, 2, 1, 2),
    }
    assert store.segments("monthly_sales")["2013-01"] == january_segments


def test_interrupted_refresh_resumes_from_incomplete_load(spark, tiny_dir, tmp_path):
    refresh = reports.refresh_monthly_sales
    with stopped_in(Store, "publish", lambda store, *_: store.version == 1):
        bind_sql_arguments(refresh)(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        bind_sql_arguments(refresh)(spark, tiny_dir, str(tmp_path)),
        get_reference_sql(refresh),
        tiny_dir,
    )
    assert Store(spark, str(tmp_path)).version == 3


def test_incremental_refresh_counts_new_late_and_same_timestamp_orders_once(
    spark, shop, tmp_path
):
    modified_dates = {
        5: "2013-06-01",
        6: "2013-06-01",
        2: "2013-05-20",
        9: "2013-07-01",
        7: "2013-06-01",
    }
    orders = [
        dict(sales_order_id=n, customer_id=n % 2, total_due=n, modified_date=day)
        for n, day in modified_dates.items()
    ]
    lines = [dict(sales_order_id=n) for n in modified_dates]
    initial_dir = shop(order_headers=[orders[0], orders[-1]], order_details=lines[:1])
    updated_dir = shop(order_headers=orders, order_details=lines)
    columns = "total_orders", "unique_customers", "total_revenue"
    for data_dir, expected in (
        (initial_dir, (1, 1, 5)),
        (updated_dir, (5, 2, 29)),
        (updated_dir, (5, 2, 29)),
    ):
        refreshed_df = reports.refresh_monthly_sales(spark, data_dir, str(tmp_path))
        assert collect_tuples(refreshed_df, *columns) == [expected]
