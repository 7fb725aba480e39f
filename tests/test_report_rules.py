"""Tests for sales and customer reports against hand-computed results on a small shared dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.support import bind_sql_arguments, lookup, collect_tuples
from tillkeeper.plans import changes, reports

YEAR_END = datetime(2013, 12, 31, 23, 59, 59, 997000)


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    # All people and contact details are synthetic.
    customer = dict(
        business_entity_id=10,
        last_name="Ash",
        emails=["a@x.example", None],
        phones=[dict(phone_number="1")],
        addresses=[dict(address_id=3, city="Ayr"), dict(address_id=4, city="Bude")],
    )
    salesperson = dict(person_type="SP", first_name="Sam")
    return samples.write_tables(
        spark,
        tmp_path_factory.mktemp("by_hand"),
        lookups=make_rows(
            "lookup_id kind lookup_name parent_id scope_code",
            (1, "territory", "North", None, None),
            (2, "category", "Bikes", None, None),
            (3, "subcategory", "Hill", 2, None),
            (4, "subcategory", "Loose", 1, None),
            (5, "state_province", "Northia", None, "US"),
            (6, "address_type", "Home", None, None),
        ),
        persons=[
            customer,
            dict(
                business_entity_id=11,
                first_name="Bo",
                emails=["b@x.example"],
                phones=[],
            ),
            salesperson | dict(business_entity_id=20, job_title="Rep", sales_quota=900),
            salesperson | dict(business_entity_id=21, job_title="Rep", sales_quota=0),
            salesperson | dict(business_entity_id=22, sales_ytd=5),
        ],
        customer_accounts=make_rows(
            "customer_id person_id territory_id",
            (1, 10, 1),
            (2, 11, 2),
            (3, None, 1),
            (4, 10, None),
        ),
        products=make_rows(
            "product_id product_name list_price product_subcategory_id",
            (1, "MOUNTAINEER", "100.0001", 3),
            (2, "Mountain Bell", 100, 4),
            (3, " Mountain Cap", 500, None),
            (4, "mountain Tent", 300, 2),
        ),
        order_headers=make_rows(
            "sales_order_id order_date customer_id sales_person_id total_due",
            (1, "2011-06-30 23:59:59", 3, 20, 1),
            (2, "2011-07-01", 1, 20, 2),
            (3, "2013-01-01", 1, 20, 100),
            (4, YEAR_END, 1, 20, 200),
            (5, "2013-02-01", 2, 21, 150),
            (6, "2013-03-01", 404, 10, 999),
            (7, "2014-01-01", 2, 22, 400),
        ),
        order_details=make_rows(
            "sales_order_id product_id order_qty unit_price line_total",
            (3, 1, 1, 10, 10),
            (3, 1, 1, 10, 10),
            (4, 1, 3, 11, 33),
            (4, 3, 1, 7, 7),
            (5, 2, 5, 2, 10),
            (6, 404, 9, 1, 9),
            (7, 2, 8, 1, 8),
            (404, 1, 9, 1, 9),
        ),
        price_requests=make_rows(
            "request_id product_id new_price",
            (2, 2, 90),
            (1, 2, 500),
            (3, 2, -1),
            (4, 3, 500),
            (5, 4, 1),
        ),
        customer_requests=make_rows(
            "request_id email_address phone city",
            (1, "B@x.example", "2", "Cork"),
            (2, "c@x.y", "3", "Ely"),
        ),
    )


def test_top_products(spark, data):
    assert collect_tuples(
        bind_sql_arguments(reports.top_products_report)(spark, data)
    ) == [
        (
            1,
            "MOUNTAINEER",
            "Bikes",
            "Hill",
            5,
            53,
            Decimal("10.3333"),
            Decimal("100.0001"),
            2,
        ),
        (2, "Mountain Bell", None, "Loose", 5, 10, 2, 100, 1),
        (3, " Mountain Cap", None, None, 1, 7, 7, 500, 1),
    ]


def test_top_products_by_territory(spark, data):
    ranked_df = reports.top_products_by_territory(spark, data).drop("product_name")
    assert sorted(collect_tuples(ranked_df)) == [
        (2013, "North", 1, 1, 5, 53, 2),
        (2013, "North", 2, 3, 1, 7, 1),
        (2013, "Unknown", 1, 2, 5, 10, 1),
        (2014, "Unknown", 1, 2, 8, 8, 1),
    ]


def test_category_rollup(spark, data):
    rollup_df = (
        reports.category_sales_rollup(spark, data)
        .filter("sales_year = 2013")
        .drop("sales_year")
    )
    assert sorted(collect_tuples(rollup_df)) == [
        ("category", "Bikes", "All", 5, 53, 2, 1),
        ("category", "Uncategorised", "All", 6, 17, 2, 2),
        ("subcategory", "Bikes", "Hill", 5, 53, 2, 1),
        ("subcategory", "Uncategorised", "Loose", 5, 10, 1, 1),
        ("subcategory", "Uncategorised", "Uncategorised", 1, 7, 1, 1),
        ("year", "All", "All", 11, 70, 3, 2),
    ]


def test_quota_progress(spark, data):
    progress = sorted(
        collect_tuples(reports.salesperson_quota_progress(spark, data, 2013))
    )
    assert len(progress) == 24
    assert [row for row in progress if row[1] in (1, 3, 12)] == [
        (20, 1, 100, 100, Decimal("11.11"), 1),
        (20, 3, 0, 100, Decimal("11.11"), 2),
        (20, 12, 200, 300, Decimal("33.33"), 1),
        (21, 1, 0, 0, None, 2),
        (21, 3, 0, 150, None, 1),
        (21, 12, 0, 150, None, 2),
    ]


def test_orders_in_range(spark, data):
    assert collect_tuples(bind_sql_arguments(reports.orders_in_range)(spark, data)) == [
        (4, YEAR_END, 200, "AC", "Ann", "Ash"),
        (5, datetime(2013, 2, 1), 150, "AC", "Bo", None),
        (3, datetime(2013, 1, 1), 100, "AC", "Ann", "Ash"),
    ]


def test_product_search(spark, data):
    assert collect_tuples(reports.product_search(spark, data)) == [
        (4, "mountain Tent", 300, 1, None, None),
        (1, "MOUNTAINEER", Decimal("100.0001"), 1, "Hill", "Bikes"),
    ]


def test_salesperson_revenue(spark, data):
    assert collect_tuples(
        reports.salesperson_revenue(spark, data, date(2012, 1, 1))
    ) == [
        (22, "Sam", None, None, 5, None, 1, 400),
        (20, "Sam", None, 900, None, None, 2, 300),
        (21, "Sam", None, 0, None, None, 1, 150),
    ]


def test_repeat_customers(spark, data):
    assert collect_tuples(reports.repeat_customers(spark, data)) == [
        (1, "Ann", "Ash", 3, 302, YEAR_END)
    ]


def test_customer_profiles(spark, data):
    profiles = collect_tuples(reports.customer_profiles(spark, data))
    assert len(profiles) == 8
    assert set(profiles) == {
        (customer_id, "Ann", "Ash", email, "1", None, city, None)
        for customer_id in (1, 4)
        for email in ("a@x.example", None)
        for city in ("Ayr", "Bude")
    }


def test_new_customer_profiles(spark, data):
    assert collect_tuples(changes.new_customer_profiles(spark, data)) == [
        (5, "Bo", "Lee", "c@x.y", "3", "1 High St", "Ely", None)
    ]


def test_repricing_revenue_impact(spark, data):
    assert collect_tuples(changes.repricing_revenue_impact(spark, data, 2013)) == [
        (2, "Mountain Bell", 100, 90, 5, -50),
        (4, "mountain Tent", 300, 1, 0, 0),
    ]


def test_inactive_customers(spark, data):
    assert collect_tuples(
        bind_sql_arguments(changes.inactive_customers_preview)(spark, data)
    ) == [
        (4, "Ann", "Ash", None, "Never ordered"),
        (3, None, None, datetime(2011, 6, 30, 23, 59, 59), "37 months ago"),
    ]


def test_archival_preview_returns_resulting_archive(spark, data):
    archive_df = changes.archive_inactive_customers(
        spark, data, run_time=datetime(2014, 7, 1)
    )
    assert lookup(archive_df, "archive_id", "customer_id") == {1: 3, 2: 4}


def test_archive_threshold_impact(spark, data):
    impact_df = bind_sql_arguments(changes.archive_threshold_impact)(
        spark, data, limits=(6, 17, 18, 48)
    )
    assert collect_tuples(impact_df) == [
        (6, 3, 1, 4, 303, 2),
        (17, 2, 1, 1, 1, 1),
        (18, 2, 1, 1, 1, 0),
        (48, 1, 1, 0, 0, 0),
    ]
