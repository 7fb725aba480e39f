"""Reports on orders and the products they contain."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.functions.dates import Period, moment, month_name
from tillkeeper.functions.money import average, sum_money
from tillkeeper.functions.text import starts_with
from tillkeeper.operators.lookups import (
    collect_category_names,
    with_categories,
    with_customer_territory,
)
from tillkeeper.operators.rows import filter_to_id_range
from tillkeeper.operators.skew import skew_aware_aggregate, skew_aware_join

# Parquet cannot skip row groups on TIMESTAMP_NTZ, so sorted copies also store the order's date.
ORDER_DAY = "order_day"
# Filters on lower(name) cannot be pushed down either, so sorted copies store the lowercase name.
LOWER_NAME = "lower_name"

# A distinct count of orders uses up to 1 KB of task memory per order line.
LINES_PER_TASK = 250_000
# A distinct count of customers holds one entry per category and subcategory of each order.
ORDERS_PER_TASK = 50_000

# Maps each monetary report column to the order column it sums.
MONTHLY_TOTALS = {
    "total_sub_total": "sub_total",
    "total_tax": "tax_amt",
    "total_freight": "freight",
    "total_revenue": "total_due",
}


def orders_in(orders: DataFrame, period: Period) -> DataFrame:
    """Return orders whose order_date falls within `period`."""
    ts_filter = F.col("order_date") >= moment(period.start)
    day_filter = F.col(ORDER_DAY) >= period.start.date()
    if period.end:
        ts_filter &= F.col("order_date") < moment(period.end)
        day_filter &= F.col(ORDER_DAY) <= period.end.date()
    return orders.filter(
        ts_filter & day_filter if ORDER_DAY in orders.columns else ts_filter
    )


def get_order_lines(
    orders: DataFrame, lines: DataFrame, rows_per_task: int | None = None
) -> DataFrame:
    """Return the lines of the given orders. For `rows_per_task`, see `skew_aware_join`."""
    order_ids = orders.select("sales_order_id")
    pruned_lines = filter_to_id_range(lines, order_ids, "sales_order_id")
    return skew_aware_join(
        pruned_lines,
        order_ids,
        "sales_order_id",
        "left_semi",
        rows_per_task=rows_per_task,
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's line_count and units. Orders without lines are dropped."""
    per_order = (
        filter_to_id_range(lines, orders, "sales_order_id")
        .groupBy("sales_order_id")
        .agg(F.count("*").alias("line_count"), F.sum("order_qty").alias("units"))
    )
    return orders.join(per_order, "sales_order_id")


def with_sales_month(orders: DataFrame) -> DataFrame:
    """Add sales_year and sales_month."""
    return orders.withColumns(
        {"sales_year": F.year("order_date"), "sales_month": F.month("order_date")}
    )


def units_sold(lines: DataFrame) -> DataFrame:
    """Return (product_id, units_sold) for each product with at least one order line."""
    return lines.groupBy("product_id").agg(F.sum("order_qty").alias("units_sold"))


def monthly_sales(
    orders: DataFrame,
    lines: DataFrame,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
    grain: str = "line",
) -> DataFrame:
    """Aggregate orders, customers, amounts and units by month from `start` through `end`.

    The range defaults to year-to-date as of the run. Orders without lines are excluded. Grain
    'line' sums an order's amounts once per line, which matches the legacy report but overstates
    revenue. Grain 'order' gives the correct totals.
    """
    if grain not in ("line", "order"):
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    weight = F.col("line_count") if grain == "line" else F.lit(1)
    period_orders = with_line_totals(
        orders_in(orders, Period.of_days(start, end, run_time)), lines
    )
    totals = [
        sum_money(F.col(c) * weight).alias(name) for name, c in MONTHLY_TOTALS.items()
    ]
    return (
        with_sales_month(period_orders)
        .groupBy("sales_year", "sales_month")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            *totals,
            F.sum(weight).alias("weight"),
            F.sum("units").alias("total_units_sold"),
        )
        .select(
            "sales_year",
            "sales_month",
            month_name("sales_month").alias("month_name"),
            "total_orders",
            "unique_customers",
            *MONTHLY_TOTALS,
            average(F.col("total_revenue"), F.col("weight")).alias("avg_order_value"),
            "total_units_sold",
        )
        .orderBy("sales_year", "sales_month")
    )


def top_products(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    lookups: DataFrame,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the top products by units sold from `start` through `end`; ties go to the lower id.

    The range defaults to year-to-date as of the run. Selling price is an unweighted mean of lines.
    """
    sales = (
        get_order_lines(
            orders_in(orders, Period.of_days(start, end, run_time)),
            lines,
            LINES_PER_TASK,
        )
        .groupBy("product_id")
        .agg(
            *_product_aggregates(),
            average(F.sum("unit_price"), F.count("*")).alias("avg_selling_price"),
        )
    )
    sort_order = F.desc("total_units_sold"), "product_id"
    top_sellers = sales.join(products, "product_id").orderBy(*sort_order).limit(count)
    return (
        with_categories(top_sellers, lookups)
        .select(
            "product_id",
            "product_name",
            "category_name",
            "subcategory_name",
            "total_units_sold",
            "total_revenue",
            "avg_selling_price",
            "list_price",
            "times_ordered",
        )
        .orderBy(*sort_order)
    )


def top_products_by_territory(
    orders: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    lookups: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Return the top products by units sold per year and territory; ties go to the lower id."""
    order_territories = with_customer_territory(
        _select_order_years(orders), accounts, lookups
    ).drop("customer_id")
    lines = lines.drop("unit_price")
    product_names = products.select("product_id", "product_name")
    group_cols = ["sales_year", "territory_name"]
    sales = skew_aware_join(
        lines, order_territories, "sales_order_id", rows_per_task=LINES_PER_TASK
    )
    totals = skew_aware_aggregate(
        sales, "product_id", group_cols, _product_aggregates(), lines, LINES_PER_TASK
    )
    # Spark applies the rank limit before the window shuffle, so no task ranks an entire territory.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_units_sold"), "product_id"
    )
    return (
        skew_aware_join(
            totals,
            product_names,
            "product_id",
            keys_like=lines,
            rows_per_task=LINES_PER_TASK,
        )
        .select(
            "sales_year",
            "territory_name",
            F.row_number().over(rank_window).alias("sales_rank"),
            "product_id",
            "product_name",
            "total_units_sold",
            "total_revenue",
            "times_ordered",
        )
        .filter(F.col("sales_rank") <= count)
    )


def category_rollup(
    orders: DataFrame, lines: DataFrame, products: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Roll up yearly units, revenue, orders and customers by subcategory, category and overall."""
    category_cols = ["category_name", "subcategory_name"]
    # Dictionary-encode names for the shuffles, using their first 1-based position in this list.
    labels = F.lit(["Uncategorised", *collect_category_names(lookups)])
    encoded = lookups.withColumn(
        "lookup_name", F.array_position(labels, F.col("lookup_name"))
    )
    catalogue = (
        with_categories(products, encoded)
        .select("product_id", *category_cols)
        .fillna(1, category_cols)
    )
    lines = lines.drop("unit_price")
    categorised_lines = skew_aware_join(
        lines, catalogue, "product_id", rows_per_task=LINES_PER_TASK
    )
    order_years = _select_order_years(orders)
    sales = skew_aware_join(
        categorised_lines,
        order_years,
        "sales_order_id",
        keys_like=lines,
        rows_per_task=LINES_PER_TASK,
    )

    # Count each order on its first row at year grain, and on its first row per category at category
    # grain. This makes order counts additive, so the order id can be dropped.
    amount_aggs = [
        F.sum(column).alias(column) for column in ("order_qty", "line_total")
    ]
    prev_category = F.lag("category_name").over(
        Window.partitionBy(order_years.columns).orderBy(category_cols)
    )
    min_count_depth = (
        F.when(prev_category.isNull(), 0)
        .when(prev_category != F.col("category_name"), 1)
        .otherwise(2)
    )
    per_order = (
        sales.groupBy(*order_years.columns, *category_cols)
        .agg(*amount_aggs)
        .withColumn("counts_from", min_count_depth)
        .drop("sales_order_id")
    )

    depth = F.col("depth")
    group_cols = ["sales_year", "depth", *category_cols]
    min_depths = {
        "category_name": 1,
        "subcategory_name": 2,
        "order_qty": 2,
        "line_total": 2,
    }

    # Distinct counts need every row at each grain; unlike a rollup, exploding keeps the rows
    # partitioned by customer. Amounts are summed at the finest grain only and rolled up at the end.
    def explode_grains(df: DataFrame) -> DataFrame:
        return df.withColumn("depth", F.explode(F.lit([0, 1, 2]))).withColumns(
            {
                column: F.when(depth >= min_depth, F.col(column))
                for column, min_depth in min_depths.items()
            }
        )

    def roll_up(amount_col: str) -> Column:
        totals = [
            F.sum(amount_col).over(Window.partitionBy("sales_year", *category_cols[:n]))
            for n in (0, 1)
        ]
        return F.array(*totals, amount_col)[depth]

    def decode_label(position: Column) -> Column:
        return F.when(position.isNull(), "All").otherwise(labels[position - 1])

    aggregates = [
        *amount_aggs,
        F.count_if(depth >= F.col("counts_from")).alias("orders"),
    ]
    per_customer = skew_aware_aggregate(
        per_order,
        "customer_id",
        group_cols,
        aggregates,
        order_years,
        ORDERS_PER_TASK,
        explode_grains,
        part="part",
    )
    # Only hot customer keys are salted into several parts. The struct ensures a null id is counted.
    is_unsalted = F.col("part").isNull()
    customer_count = F.count_if(is_unsalted) + F.count_distinct(
        F.when(~is_unsalted, F.struct("customer_id"))
    )
    return (
        per_customer.groupBy(*group_cols)
        .agg(
            *amount_aggs,
            F.sum("orders").alias("orders"),
            customer_count.alias("customers"),
        )
        .select(
            "sales_year",
            F.lit(["year", "category", "subcategory"])[depth].alias("grain"),
            *(decode_label(F.col(name)).alias(name) for name in category_cols),
            roll_up("order_qty").alias("total_units_sold"),
            roll_up("line_total").alias("total_revenue"),
            F.col("orders").alias("total_orders"),
            F.col("customers").alias("unique_customers"),
        )
    )


def search_products(products: DataFrame, prefix: str, min_price: Decimal) -> DataFrame:
    """Return products priced above `min_price` whose name starts with `prefix`, ignoring case."""
    matches_prefix = starts_with("product_name", prefix)
    if LOWER_NAME in products.columns:
        matches_prefix = F.col(LOWER_NAME).startswith(F.lower(F.lit(prefix)))
    return products.filter((F.col("list_price") > min_price) & matches_prefix).drop(
        LOWER_NAME
    )


def product_search(
    products: DataFrame,
    lookups: DataFrame,
    prefix: str,
    min_price: Decimal = Decimal(100),
) -> DataFrame:
    """Return `search_products` results with category names, sorted by descending list price."""
    return (
        with_categories(search_products(products, prefix, min_price), lookups)
        .select(
            "product_id",
            "product_name",
            "list_price",
            "standard_cost",
            "subcategory_name",
            "category_name",
        )
        .orderBy(F.desc("list_price"), "product_id")
    )


def _select_order_years(orders: DataFrame) -> DataFrame:
    return orders.select(
        "sales_order_id", "customer_id", F.year("order_date").alias("sales_year")
    )


def _product_aggregates() -> list[Column]:
    return [
        F.sum("order_qty").alias("total_units_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.count_distinct("sales_order_id").alias("times_ordered"),
    ]
