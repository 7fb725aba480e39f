"""Validate price change requests and compute their effect on the product table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import Period
from tillkeeper.functions.money import zero_if_null, scale_money
from tillkeeper.functions.text import is_blank, match_key
from tillkeeper.operators.ordered import lag_row, with_window_measures
from tillkeeper.operators.rows import union_all
from tillkeeper.operators.sales import get_order_lines, orders_in, units_sold
from tillkeeper.operators.skew import skew_aware_join

ACCEPTED = "accepted"


def resolve_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Match distinct requests to products, adding resolved_product_id and stored_price.

    Invalid requests get an error code in `fault` instead. A product_id takes precedence, with no
    fallback to the name if it is not found. A name must match exactly one product.
    """
    product_lookup = products.select(
        "product_id",
        match_key("product_name").alias("name_key"),
        F.col("product_id").alias("resolved_product_id"),
        F.col("list_price").alias("stored_price"),
    )
    has_id = F.col("product_id").isNotNull()
    name_requests = requests.filter(~has_id).withColumn(
        "name_key", match_key("product_name")
    )
    name_matches = skew_aware_join(
        product_lookup,
        name_requests.select("name_key").distinct(),
        "name_key",
        "left_semi",
    )
    products_by_name = name_matches.groupBy("name_key").agg(
        F.min("resolved_product_id").alias("resolved_product_id"),
        F.min("stored_price").alias("stored_price"),
        F.count("*").alias("matches"),
    )
    joined = union_all(
        [
            skew_aware_join(
                requests.filter(has_id),
                product_lookup.drop("name_key"),
                "product_id",
                "left",
            ),
            skew_aware_join(name_requests, products_by_name, "name_key", "left"),
        ]
    )
    error_code = (
        F.when(~has_id & is_blank("product_name"), "missing_product")
        .when(F.col("new_price").isNull() | (F.col("new_price") < 0), "invalid_price")
        .when(F.col("resolved_product_id").isNull(), "product_not_found")
        .when(F.col("matches") > 1, "ambiguous_name")
    )
    return joined.select(
        *requests.columns,
        error_code.alias("fault"),
        F.when(error_code.isNull(), F.col("resolved_product_id")).alias(
            "resolved_product_id"
        ),
        F.when(error_code.isNull(), F.col("stored_price")).alias("stored_price"),
    ).distinct()


def validate_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Validate and deduplicate requests, adding outcome, resolved_product_id and current_price.

    Equivalent to processing requests sequentially in request_id order: each is compared with the
    price set by the product's previous valid request and rejected if the price is unchanged.
    """
    return validate_resolved_requests(resolve_requests(requests, products))


def validate_resolved_requests(resolved_requests: DataFrame) -> DataFrame:
    """Run the second step of `validate_requests` on the output of `resolve_requests`."""
    with_previous_price = with_window_measures(
        resolved_requests,
        ["resolved_product_id"],
        ["request_id"],
        before=lag_row("new_price"),
    )
    current_price = F.when(
        F.col("fault").isNull(), F.coalesce("before.new_price", "stored_price")
    )
    outcome = F.when(F.col("new_price") == current_price, "unchanged_price").otherwise(
        ACCEPTED
    )
    return with_previous_price.select(
        *resolved_requests.drop("fault", "resolved_product_id", "stored_price").columns,
        F.coalesce("fault", outcome).alias("outcome"),
        "resolved_product_id",
        current_price.alias("current_price"),
    )


def get_latest_requests(valid_requests: DataFrame) -> DataFrame:
    """Return each product's request count and the id, price and timestamp of its latest request."""
    return valid_requests.groupBy(F.col("resolved_product_id").alias("product_id")).agg(
        F.count("*").alias("requests"),
        F.max("request_id").alias("request_id"),
        F.max_by("new_price", "request_id").alias("new_price"),
        F.max_by("requested_at", "request_id").alias("requested_at"),
    )


def reprice(products: DataFrame, accepted_requests: DataFrame) -> DataFrame:
    """Apply each product's latest accepted price and add its request count as `requests`."""
    return (
        products.join(get_latest_requests(accepted_requests), "product_id", "left")
        .withColumns(
            {
                "list_price": F.coalesce("new_price", "list_price"),
                "modified_date": F.coalesce("requested_at", "modified_date"),
                "requests": zero_if_null("requests"),
            }
        )
        .select(*products.columns, "requests")
    )


def scale_prices(products: DataFrame, condition: Column, factor: Decimal) -> DataFrame:
    """Scale list_price by `factor` where `condition` holds, adding old_list_price and `assigned`."""
    price = F.col("list_price")
    return products.withColumns(
        {"old_list_price": price, "assigned": F.coalesce(condition, F.lit(False))}
    ).withColumn(
        "list_price",
        F.when(F.col("assigned"), scale_money(price, factor)).otherwise(price),
    )


def estimate_revenue_impact(
    requests: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    period: Period,
) -> DataFrame:
    """Estimate revenue change per product from its latest requested price and `period` volume."""
    latest_requests = get_latest_requests(
        resolve_requests(requests, products).filter(F.col("fault").isNull())
    )
    sales_volumes = units_sold(get_order_lines(orders_in(orders, period), lines))
    price_delta = F.col("new_price") - F.col("list_price")
    return (
        products.join(latest_requests, "product_id")
        .filter(price_delta != 0)
        .join(sales_volumes, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.col("list_price").alias("old_list_price"),
            F.col("new_price").alias("new_list_price"),
            zero_if_null("units_sold").alias("units_sold"),
            (zero_if_null("units_sold") * price_delta)
            .cast("decimal(38,4)")
            .alias("revenue_change"),
        )
        .orderBy(F.abs("revenue_change").desc(), "product_id")
    )
