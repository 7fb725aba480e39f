"""Reports on sales, products, salespeople and customers."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.functions.dates import Period, start_of_day, moment
from tillkeeper.functions.money import sum_money
from tillkeeper.jobs import layouts, sales_totals
from tillkeeper.operators import customers, sales, salespeople
from tillkeeper.operators.rows import union_all
from tillkeeper.plans import defaults
from tillkeeper.session import run_in_parallel
from tillkeeper.sources.store import Store, replace
from tillkeeper.sources.tables import read_table, read_tables


def monthly_sales_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
    grain: str = "line",
) -> DataFrame:
    """Orders, customers, money totals and units for each month of a date range.

    The start defaults to 1 January of the run year, and the end to the run day. Amounts count
    once per order line, as they always have in this report; grain 'order' gives true totals.
    """
    orders, lines = read_tables(spark, data_dir, "order_headers", "order_details")
    return sales.monthly_sales(orders, lines, start, end, run_time, grain)


def year_to_date_sales(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """True monthly totals, each order counted once, from New Year through the run day."""
    return monthly_sales_report(spark, data_dir, None, None, run_time, grain="order")


def top_products_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
    count: int = 10,
) -> DataFrame:
    """The products that sold most units in a date range, with category, revenue and prices."""
    tables = read_tables(
        spark, data_dir, "order_headers", "order_details", "products", "lookups"
    )
    return sales.top_products(*tables, start, end, run_time, count)


def top_products_by_territory(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """The best-selling products of every sales territory and year."""
    names = "order_headers", "order_details", "customer_accounts", "products", "lookups"
    return sales.top_products_by_territory(*read_tables(spark, data_dir, *names), count)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly units, revenue, orders and customers by subcategory, by category and overall."""
    tables = read_tables(
        spark, data_dir, "order_headers", "order_details", "products", "lookups"
    )
    return sales.category_rollup(*tables)


def salesperson_performance(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Every employed salesperson ranked by sales in a date range, with quota attainment."""
    tables = read_tables(spark, data_dir, "persons", "order_headers", "lookups")
    return salespeople.performance(*tables, start, end, run_time)


def salesperson_quota_progress(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Each salesperson's running sales, quota attainment and rank through the months of a year."""
    persons, orders = read_tables(spark, data_dir, "persons", "order_headers")
    return salespeople.compute_quota_progress(
        persons, orders, year or date.today().year
    )


def orders_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    layout_store: str | None = None,
) -> DataFrame:
    """All orders from `start` through `end` with account number and buyer, largest first."""
    orders = _read_layout_or_table(
        spark, data_dir, layout_store, layouts.ORDERS_BY_DATE
    )
    accounts, persons = read_tables(spark, data_dir, "customer_accounts", "persons")
    return customers.get_orders_with_customers(
        orders, accounts, persons, Period.of_days(start, end)
    )


def product_search(
    spark: SparkSession,
    data_dir: str,
    prefix: str = defaults.PRODUCT_PREFIX,
    min_price: Decimal = defaults.PRICE_FLOOR,
    layout_store: str | None = None,
) -> DataFrame:
    """Products by name prefix above a price floor, with their categories, dearest first."""
    products = _read_layout_or_table(
        spark, data_dir, layout_store, layouts.PRODUCTS_BY_NAME
    )
    return sales.product_search(
        products, read_table(spark, data_dir, "lookups"), prefix, min_price
    )


def salesperson_revenue(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    layout_store: str | None = None,
) -> DataFrame:
    """Orders and revenue of each salesperson who sold since a day, beside their stored figures.

    The day defaults to 1 January of this year.
    """
    since = since or date(date.today().year, 1, 1)
    orders = _read_layout_or_table(
        spark, data_dir, layout_store, layouts.ORDERS_BY_SALESPERSON
    )
    return salespeople.compute_revenue_since(
        read_table(spark, data_dir, "persons"), orders, since
    )


def repeat_customers(
    spark: SparkSession,
    data_dir: str,
    more_than: int = 2,
    layout_store: str | None = None,
) -> DataFrame:
    """The purchase history of named customers with several orders, highest spend first."""
    orders = _read_layout_or_table(
        spark, data_dir, layout_store, layouts.ORDERS_BY_CUSTOMER
    )
    accounts, persons = read_tables(spark, data_dir, "customer_accounts", "persons")
    return customers.repeat_customers(orders, accounts, persons, more_than)


def measure_layout_gain(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    year: int | None = None,
    since: date | None = None,
    prefix: str = defaults.PRODUCT_PREFIX,
    min_price: Decimal = defaults.PRICE_FLOOR,
) -> DataFrame:
    """Write the four tuned reports from their layouts, and count the rows that each had to read.

    Missing layouts are built first. Orders are listed for `year`, by default this one, and
    salespeople are totalled `since` a day, by default the first of that year.
    """
    target = Store(spark, store)
    year = year or date.today().year
    first, last = date(year, 1, 1), date(year, 12, 31)
    since = since or first
    names = {layout.table for layout in layouts.COVERING_LAYOUTS}
    layouts.build_missing_layouts(
        target, {name: read_table(spark, data_dir, name) for name in names}
    )

    def measure(
        plan: Callable,
        arguments: tuple,
        layout: layouts.Layout,
        amount: str,
        seek: Callable,
    ) -> DataFrame:
        name = plan.__name__
        stored = target.read(layout.name)
        report = plan(spark, data_dir, *arguments, layout_store=target.location)
        return target.publish(replace(name, report))[name].agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("report_rows"),
            sum_money(amount).alias("report_total"),
            F.lit(stored.count()).cast("long").alias("table_rows"),
            F.lit(layouts.count_scanned_rows(seek(stored)))
            .cast("long")
            .alias("rows_read"),
        )

    # Each report's own filter, which is all that its scan can skip by.
    dated = partial(sales.orders_in, period=Period.of_year(year))
    named = partial(sales.search_products, prefix=prefix, min_price=min_price)
    assisted = partial(salespeople.assisted_orders, period=Period(start_of_day(since)))
    reports = [
        (orders_in_range, (first, last), layouts.ORDERS_BY_DATE, "total_due", dated),
        (
            product_search,
            (prefix, min_price),
            layouts.PRODUCTS_BY_NAME,
            "list_price",
            named,
        ),
        (
            salesperson_revenue,
            (since,),
            layouts.ORDERS_BY_SALESPERSON,
            "total_revenue",
            assisted,
        ),
        (
            repeat_customers,
            (),
            layouts.ORDERS_BY_CUSTOMER,
            "total_spent",
            lambda orders: orders,
        ),
    ]
    return union_all(run_in_parallel(spark, lambda report: measure(*report), reports))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's name with each combination of their emails, phones and addresses."""
    return customers.build_contact_profiles(
        *read_tables(spark, data_dir, "customer_accounts", "persons")
    )


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who share an email or phone, directly or through others: the likely duplicates."""
    return customers.find_duplicate_persons(read_table(spark, data_dir, "persons"))


def refresh_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    load_ends: tuple[datetime, ...] = (),
) -> DataFrame:
    """Keep a stored monthly sales table current load by load, correcting months with late orders.

    Each load holds the orders entered before its end; a last one holds the rest, and on later runs
    each takes in the orders that it has gained.
    """
    target = Store(spark, store)
    orders, lines = read_tables(spark, data_dir, "order_headers", "order_details")
    entered = F.col("modified_date")
    for load_no, (start, end) in enumerate(pairwise([None, *load_ends, None]), start=1):
        load = orders if start is None else orders.filter(entered >= moment(start))
        load = load if end is None else load.filter(entered < moment(end))
        sales_totals.load_orders(target, load_no, load, lines)
    return target.read(sales_totals.MONTHLY_SALES)


def _read_layout_or_table(
    spark: SparkSession, data_dir: str, layout_store: str | None, layout: layouts.Layout
) -> DataFrame:
    """The rows behind a tuned report: its covering layout if a store is named, else the table."""
    if layout_store is None:
        return read_table(spark, data_dir, layout.table)
    return Store(spark, layout_store).read(layout.name)
