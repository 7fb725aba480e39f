"""Reports on salespeople. Orders are aggregated per salesperson before any join."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.functions.dates import Period, start_of_day
from tillkeeper.functions.money import MONEY_TOTAL, average, zero_if_null, percentage
from tillkeeper.operators.lookups import get_territories
from tillkeeper.operators.ordered import with_rank
from tillkeeper.operators.sales import orders_in
from tillkeeper.operators.skew import skew_aware_join


def is_salesperson() -> Column:
    """True for persons with a salesperson record."""
    return F.col("person_type") == "SP"


def is_employee() -> Column:
    """True for persons with an employee record."""
    return F.col("job_title").isNotNull()


def performance(
    persons: DataFrame,
    orders: DataFrame,
    lookups: DataFrame,
    start: date | None = None,
    end: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return sales, quota attainment and rank per employed salesperson from `start` through `end`.

    The range defaults to year-to-date as of the run. Salespeople without orders are included, and
    ties share a rank.
    """
    sales = (
        assisted_orders(orders, Period.of_days(start, end, run_time))
        .groupBy("sales_person_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_due").alias("sales"),
        )
    )
    salespeople = skew_aware_join(
        _get_employed_salespeople(
            persons, "first_name", "last_name", "job_title", "territory_id"
        ),
        get_territories(lookups),
        "territory_id",
        "left",
    )
    report = salespeople.join(sales, "sales_person_id", "left").select(
        "sales_person_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "job_title",
        F.col("territory_name").alias("sales_territory"),
        zero_if_null("orders").alias("total_orders"),
        zero_if_null("customers").alias("unique_customers"),
        zero_if_null("sales").alias("total_sales"),
        zero_if_null(average(F.col("sales"), F.col("orders"))).alias("avg_order_value"),
        "sales_quota",
        percentage(zero_if_null("sales"), F.col("sales_quota")).alias(
            "quota_attainment_pct"
        ),
    )
    ranked = with_rank(report, "sales_rank", "total_sales", "sales_person_id")
    return ranked.orderBy("sales_rank", "sales_person_id")


def compute_revenue_since(
    persons: DataFrame, orders: DataFrame, since: date
) -> DataFrame:
    """Return order count, revenue and stored metrics for salespeople with orders since a date."""
    sales = (
        assisted_orders(orders, Period(start_of_day(since)))
        .groupBy(F.col("sales_person_id").alias("business_entity_id"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("total_due").alias("total_revenue"),
        )
    )
    person_cols = [
        "first_name",
        "last_name",
        "sales_quota",
        "sales_ytd",
        "sales_last_year",
    ]
    return (
        persons.filter(is_salesperson())
        .select("business_entity_id", *person_cols)
        .join(sales, "business_entity_id")
        .orderBy(F.desc("total_revenue"), "business_entity_id")
    )


def compute_quota_progress(
    persons: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Return monthly sales, running total and its rank, with 12 rows per employed salesperson."""
    sales = (
        assisted_orders(orders, Period.of_year(year))
        .groupBy("sales_person_id", F.month("order_date").alias("sales_month"))
        .agg(F.sum("total_due").alias("sales"))
    )
    ytd_window = Window.partitionBy("sales_person_id").orderBy("sales_month")
    progress = (
        _get_employed_salespeople(persons)
        .withColumn("sales_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(sales, ["sales_person_id", "sales_month"], "left")
        .withColumn(
            "sales_to_date",
            zero_if_null(F.sum("sales").over(ytd_window)).cast(MONEY_TOTAL),
        )
        .select(
            "sales_person_id",
            "sales_month",
            zero_if_null("sales").alias("month_sales"),
            "sales_to_date",
            percentage(F.col("sales_to_date"), F.col("sales_quota")).alias(
                "quota_attainment_pct"
            ),
        )
    )
    return with_rank(
        progress, "sales_rank", "sales_to_date", "sales_person_id", ["sales_month"]
    )


def assisted_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Return orders in `period`, excluding online orders that have no salesperson."""
    return orders_in(orders, period).filter(F.col("sales_person_id").isNotNull())


def _get_employed_salespeople(persons: DataFrame, *columns: str) -> DataFrame:
    return persons.filter(is_salesperson() & is_employee()).select(
        F.col("business_entity_id").alias("sales_person_id"), "sales_quota", *columns
    )
