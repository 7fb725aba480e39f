"""Plans that validate and apply customer and price changes.

`user` defaults to the current OS user and `run_time` to the current time.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.functions.dates import Period
from tillkeeper.jobs import daily, mutations, price_batches
from tillkeeper.operators import archival, onboarding, pricing
from tillkeeper.operators.customers import build_contact_profiles
from tillkeeper.operators.rows import split_into_batches, filter_to_id_range
from tillkeeper.plans.defaults import resolve_user, resolve_run_time
from tillkeeper.sources.store import Store
from tillkeeper.sources.tables import read_table, read_tables


def validate_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up request's validation outcome: accepted, or the first failed check."""
    tables = read_tables(spark, data_dir, "customer_requests", "persons", "lookups")
    return onboarding.validate_requests(*tables, keep=["request_id"])


def onboard_customers(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Create, audit and return a person and account for each valid sign-up request."""
    requests = read_table(spark, data_dir, "customer_requests")
    return mutations.onboard_customers(
        Store(spark, store, data_dir), requests, resolve_run_time(run_time)
    )


def new_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Process the sign-up requests and read the new customers' profiles back from the store."""
    database = Store(spark, store, data_dir)
    requests = read_table(spark, data_dir, "customer_requests")
    new_customers = mutations.onboard_customers(
        database, requests, resolve_run_time(run_time)
    )
    accounts = filter_to_id_range(
        database.read("customer_accounts"), new_customers, "customer_id"
    )
    persons = filter_to_id_range(
        database.read("persons"), new_customers, "business_entity_id"
    )
    return build_contact_profiles(accounts, persons)


def validate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price request's validation outcome, resolved product ID and current price."""
    requests, products = read_tables(spark, data_dir, "price_requests", "products")
    validated = pricing.validate_requests(requests, products)
    return validated.select(
        "request_id", "outcome", "resolved_product_id", "current_price"
    )


def update_product_prices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply valid price requests in order, with auditing and alerts; return old and new prices."""
    requests = read_table(spark, data_dir, "price_requests")
    return mutations.update_prices(Store(spark, store, data_dir), requests)


def merge_price_batches(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge price requests into a stored product table in batches and return the table."""
    target = Store(spark, store)
    requests, products = read_tables(spark, data_dir, "price_requests", "products")
    for batch in split_into_batches(requests, "request_id", batches):
        price_batches.merge_price_batch(target, products, batch)
    return target.read(price_batches.MERGED_PRODUCTS)


def scale_product_prices(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    *,
    condition: str,
    factor: Decimal,
    user: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Scale prices by `factor` for products matching a SQL condition, in one audited statement."""
    database = Store(spark, store, data_dir)
    audit_context = (resolve_user(user), resolve_run_time(run_time))
    return mutations.scale_prices(database, F.expr(condition), factor, *audit_context)


def repricing_revenue_impact(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Estimate the revenue impact of pending price requests.

    Uses sales volumes from `year`, which defaults to the previous calendar year.
    """
    table_names = "price_requests", "products", "order_headers", "order_details"
    period = Period.of_year(year or datetime.now().year - 1)
    return pricing.estimate_revenue_impact(
        *read_tables(spark, data_dir, *table_names), period
    )


def inactive_customers_preview(
    spark: SparkSession,
    data_dir: str,
    months: int = 36,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the customers that archival would remove, without modifying any data."""
    tables = read_tables(
        spark, data_dir, "customer_accounts", "persons", "order_headers"
    )
    return archival.preview_inactive_customers(
        *tables, resolve_run_time(run_time), months
    )


def archive_threshold_impact(
    spark: SparkSession,
    data_dir: str,
    limits: tuple[int, ...] = (12, 24, 36, 48),
    run_time: datetime | None = None,
) -> DataFrame:
    """Compare inactivity thresholds by affected customers and orders, and returning customers."""
    accounts, orders = read_tables(
        spark, data_dir, "customer_accounts", "order_headers"
    )
    return archival.compute_threshold_impact(
        accounts, orders, resolve_run_time(run_time), limits
    )


def archival_counts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    months: int = 36,
    run_time: datetime | None = None,
) -> DataFrame:
    """Count the customers that would be archived and deleted, without modifying any data."""
    database = Store(spark, store, data_dir)
    return mutations.archive_customers(
        database, resolve_user(None), resolve_run_time(run_time), months
    ).counts()


def archive_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    months: int = 36,
    preview: bool = True,
    user: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Move inactive customers to the archive, with auditing and alerts, and return the archive.

    Changes are applied only when `preview` is False. A preview returns the projected archive.
    """
    database = Store(spark, store, data_dir)
    audit_context = (resolve_user(user), resolve_run_time(run_time))
    result = mutations.archive_customers(database, *audit_context, months, preview)
    if not preview:
        return result.archive
    inactive_accounts = result.accounts.join(
        result.archived, "customer_id", "left_semi"
    )
    return result.archive.unionByName(
        mutations.build_archive_entries(
            database, inactive_accounts, *audit_context, months
        )
    )


def delete_listed_customers(
    spark: SparkSession,
    data_dir: str,
    key_list: str,
    store: str | None = None,
    user: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Delete the listed customers in one statement and return its audit rows.

    `key_list` is the path to a Parquet file of customer_id values.
    """
    database = Store(spark, store, data_dir)
    keys = spark.read.parquet(key_list)
    return mutations.delete_customers(
        database, keys, resolve_user(user), resolve_run_time(run_time)
    )


def run_daily_changes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    months: int = 36,
    user: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run onboarding, repricing and archival as one restartable job and return table row counts."""
    database = Store(spark, store, data_dir)
    requests = read_tables(spark, data_dir, "customer_requests", "price_requests")
    daily.run_daily_changes(
        database, *requests, resolve_user(user), resolve_run_time(run_time), months
    )
    return daily.store_summary(database)
