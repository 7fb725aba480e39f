"""Resolve ids against the reference data in the `lookups` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.operators.skew import skew_aware_join

UNKNOWN_TERRITORY = "Unknown"


def filter_by_kind(lookups: DataFrame, kind: str) -> DataFrame:
    """Return the lookup rows of the given `kind`."""
    return lookups.filter(F.col("kind") == kind)


def get_territories(lookups: DataFrame) -> DataFrame:
    """Return (territory_id, territory_name) for every sales territory."""
    return filter_by_kind(lookups, "territory").select(
        F.col("lookup_id").alias("territory_id"),
        F.col("lookup_name").alias("territory_name"),
    )


def collect_category_names(lookups: DataFrame) -> list[str]:
    """Return the sorted, distinct category and subcategory names.

    Lookup tables are small enough to collect to the driver.
    """
    names = lookups.filter(F.col("kind").isin("category", "subcategory")).select(
        "lookup_name"
    )
    return sorted({row.lookup_name for row in names.dropna().collect()})


def with_categories(products: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add subcategory_name and category_name; a null or unmatched join key gives null."""
    subcategories = filter_by_kind(lookups, "subcategory").select(
        F.col("lookup_id").alias("product_subcategory_id"),
        F.col("lookup_name").alias("subcategory_name"),
        "parent_id",
    )
    categories = filter_by_kind(lookups, "category").select(
        F.col("lookup_id").alias("parent_id"),
        F.col("lookup_name").alias("category_name"),
    )
    enriched_products = skew_aware_join(
        products, subcategories, "product_subcategory_id", "left"
    )
    return skew_aware_join(enriched_products, categories, "parent_id", "left").drop(
        "parent_id"
    )


def with_customer_territory(
    orders: DataFrame, accounts: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add the territory_name of each order's customer account, defaulting to 'Unknown'."""
    account_territories = skew_aware_join(
        accounts.select("customer_id", "territory_id"),
        get_territories(lookups),
        "territory_id",
    )
    return skew_aware_join(
        orders, account_territories.drop("territory_id"), "customer_id", "left"
    ).fillna({"territory_name": UNKNOWN_TERRITORY})
