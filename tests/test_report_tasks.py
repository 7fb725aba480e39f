"""Tests that reports counting distinct orders scale task count, not task size, with order lines."""

import re
from datetime import date

import pytest

from tests.support import physical_plan
from tillkeeper.operators import sales
from tillkeeper.sources.tables import read_tables

pytestmark = pytest.mark.parametrize(
    ("line_count", "tasks"), [(3_000_000, 12), (9_000_000, 36)]
)


@pytest.fixture
def tables(spark, cluster_like, shop, line_count):
    """Build input DataFrames with four lines per order across 1,000 products."""
    orders_df = spark.range(line_count // 4).selectExpr(
        "id AS sales_order_id",
        "id % 1000 AS customer_id",
        "TIMESTAMP_NTZ '2013-05-01' order_date",
    )
    lines_df = spark.range(line_count).selectExpr(
        "id DIV 4 AS sales_order_id",
        "id % 1000 AS product_id",
        "1 AS order_qty",
        "2.5 AS unit_price",
        "2.5 AS line_total",
    )
    data_dir = shop(
        products=[dict(product_id=product_id) for product_id in range(1000)]
    )
    products_df, lookups_df = read_tables(spark, data_dir, "products", "lookups")
    return dict(
        orders=orders_df, lines=lines_df, products=products_df, lookups=lookups_df
    )


def fixed_shuffle_task_counts(df, partition_key):
    """Return the partition counts of shuffles on `partition_key` that AQE cannot coalesce."""
    pattern = rf"hashpartitioning\({partition_key}#\w+, (\d+)\), REPARTITION_BY_NUM"
    return {int(count) for count in re.findall(pattern, physical_plan(df))}


def test_category_rollup_task_count_scales_with_lines_and_orders(
    tables, line_count, tasks
):
    report_df = sales.category_rollup(**tables)
    assert (
        fixed_shuffle_task_counts(report_df, "sales_order_id")
        == fixed_shuffle_task_counts(report_df, "product_id")
        == {tasks}
    )
    assert fixed_shuffle_task_counts(report_df, "customer_id") == {
        line_count // 4 // 50_000
    }


def test_territory_ranking_task_count_scales_with_lines(spark, tables, tasks):
    accounts_df = spark.range(1000).selectExpr(
        "id AS customer_id", "id % 10 AS territory_id"
    )
    report_df = sales.top_products_by_territory(accounts=accounts_df, **tables)
    assert (
        fixed_shuffle_task_counts(report_df, "sales_order_id")
        == fixed_shuffle_task_counts(report_df, "product_id")
        == {tasks}
    )


def test_top_products_task_count_scales_with_lines(tables, tasks):
    report_df = sales.top_products(
        start=date(2013, 1, 1), end=date(2013, 12, 31), **tables
    )
    assert fixed_shuffle_task_counts(report_df, "sales_order_id") == {tasks}
