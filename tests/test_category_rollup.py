"""Test the category rollup's shuffle volume and its correctness on skewed keys and edge cases."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, physical_plan, track_rows_moved
from tillkeeper.operators import sales
from tillkeeper.operators.lookups import with_categories

ORDERS, LINES = 6_000, 18_000


@pytest.fixture
def tables(spark):
    """Build orders with three lines each, covering same-name, orphan and unknown subcategories."""
    orders = spark.range(ORDERS).selectExpr(
        "id AS sales_order_id",
        "id % 2999 AS customer_id",
        "make_timestamp_ntz(2012 + id % 2, 5, 1, 0, 0, 0) AS order_date",
    )
    lines = spark.range(LINES).selectExpr(
        "id DIV 3 AS sales_order_id",
        "pmod(xxhash64(id), 200) AS product_id",
        "CAST(id % 4 AS INT) AS order_qty",
        "CAST(id / 8 AS DECIMAL(28,6)) AS line_total",
    )
    products = spark.range(200).selectExpr(
        "id AS product_id", "id % 7 AS product_subcategory_id"
    )
    lookups = spark.sql("""
        SELECT * FROM VALUES
            (10L, 'category', 'Bikes', NULL), (11L, 'category', 'Bikes', NULL),
            (12L, 'category', 'Parts', NULL), (0L, 'subcategory', 'Hill', 10L),
            (1L, 'subcategory', 'Hill', 11L), (2L, 'subcategory', 'Road', 10L),
            (3L, 'subcategory', 'Road', 12L), (4L, 'subcategory', 'Loose', NULL),
            (5L, 'subcategory', NULL, 12L)
        AS lookups(lookup_id, kind, lookup_name, parent_id)""")
    return dict(orders=orders, lines=lines, products=products, lookups=lookups)


def with_skewed_key(df, column, value):
    """Set `column` to `value` in about a third of the rows."""
    is_sampled = F.pmod(F.hash(F.lit(column), *df.columns), F.lit(3)) == 0
    return df.withColumn(column, F.when(is_sampled, value).otherwise(F.col(column)))


def native_rollup(orders, lines, products, lookups):
    """Compute the expected report with Spark grouping sets, counting null as one customer."""
    name_cols = ["category_name", "subcategory_name"]
    catalogue = with_categories(products, lookups).fillna("Uncategorised")
    grain = F.when(F.grouping(name_cols[0]) == 1, "year").when(
        F.grouping(name_cols[1]) == 1, "category"
    )
    return (
        lines.join(orders, "sales_order_id")
        .join(catalogue, "product_id")
        .withColumn("sales_year", F.year("order_date"))
        .groupingSets(
            [["sales_year", *name_cols[:n]] for n in range(3)], "sales_year", *name_cols
        )
        .agg(
            grain.otherwise("subcategory").alias("grain"),
            F.sum("order_qty").alias("total_units_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.count_distinct(F.struct("sales_order_id", "customer_id")).alias(
                "total_orders"
            ),
            F.count_distinct(F.struct("customer_id")).alias("unique_customers"),
        )
        .fillna("All")
    )


def assert_matches_native_rollup(tables):
    report = sales.category_rollup(**tables)
    assert row_multiset(report) == row_multiset(
        native_rollup(**tables), *report.columns
    )


def test_rows_per_shuffle_do_not_exceed_order_line_count(spark, cluster_like, tables):
    with track_rows_moved(spark) as shuffle_row_counts:
        sales.category_rollup(**tables).collect()
    assert max(shuffle_row_counts) <= LINES


def test_order_lines_are_shuffled_without_string_columns(cluster_like, tables):
    plan = sales.category_rollup(**tables)._jdf.queryExecution().optimizedPlan()
    nodes = (plan.p(i) for i in range(len(plan.treeString().splitlines())))
    shuffle_schemas = [
        n.schema().toDDL() for n in nodes if n.nodeName() == "RepartitionByExpression"
    ]
    assert shuffle_schemas and "STRING" not in "".join(shuffle_schemas)


@pytest.mark.parametrize("name", ["Uncategorised", "All", "", "bikes", "Hill"])
def test_supports_arbitrary_category_names(tables, name):
    assert_matches_native_rollup(
        tables | {"lookups": tables["lookups"].replace("Parts", name)}
    )


def test_matches_native_rollup_with_nulls_and_duplicate_ids(cluster_like, tables):
    for name, df in tables.items():
        with_nulls = df
        for column in df.columns:
            with_nulls = with_skewed_key(with_nulls, column, None)
        tables[name] = df.union(with_nulls)
    assert_matches_native_rollup(tables)


@pytest.mark.parametrize(
    ("table", "key"),
    [("orders", "customer_id"), ("lines", "sales_order_id"), ("lines", "product_id")],
)
def test_skewed_key_is_counted_once(cluster_like, tables, table, key):
    assert_matches_native_rollup(
        tables | {table: with_skewed_key(tables[table], key, 7)}
    )


@pytest.mark.parametrize("customer", [7, None])
def test_skewed_customer_key_is_salted_in_a_single_pass(cluster_like, tables, customer):
    tables["orders"] = with_skewed_key(tables["orders"], "customer_id", customer)
    plan = physical_plan(sales.category_rollup(**tables))
    assert "Union" not in plan
    assert re.search(r"hashpartitioning\(customer_id#\w+, part#", plan)
    assert_matches_native_rollup(tables)
