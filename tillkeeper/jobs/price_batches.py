"""Merge batches of price requests into a stored product table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.jobs.incremental import filter_unseen_rows
from tillkeeper.operators import pricing
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.scratch import materialize, scratch_scope
from tillkeeper.sources.store import Store, append, replace

MERGED_PRODUCTS = "merged_products"
MERGED_REQUESTS = "merged_price_requests"
SUPERSEDED = "superseded"


@scratch_scope()
def merge_price_batch(store: Store, products: DataFrame, requests: DataFrame) -> None:
    """Merge a batch into the stored product table, initialized from `products` on the first run.

    Every request is stored with its outcome, so replays are idempotent. A late-arriving request is
    applied normally unless its product already has a valid request with a higher id, in which case
    it is marked 'superseded'. Either way, final prices match those of in-order processing.
    """
    new_requests = filter_unseen_rows(store, requests, ["request_id"], MERGED_REQUESTS)
    if MERGED_PRODUCTS not in store:
        target = products.withColumn("price_changes", F.lit(0).cast("long"))
        resolved = pricing.resolve_requests(new_requests, target)
    elif new_requests.isEmpty():
        return
    else:
        target = store.read(MERGED_PRODUCTS)
        resolved = _mark_superseded(
            store, materialize(pricing.resolve_requests(new_requests, target))
        )

    validated = materialize(pricing.validate_resolved_requests(resolved))
    merged = pricing.reprice(
        target, validated.filter(F.col("outcome") == pricing.ACCEPTED)
    )
    merged = merged.withColumn(
        "price_changes", F.col("price_changes") + F.col("requests")
    )
    store.publish(
        replace(MERGED_PRODUCTS, merged.drop("requests")),
        append(MERGED_REQUESTS, validated),
    )


def _mark_superseded(store: Store, resolved: DataFrame) -> DataFrame:
    min_request_id = resolved.agg(F.min("request_id")).first()[0]
    latest_per_product = (
        store.read(MERGED_REQUESTS)
        .filter(F.col("request_id") > min_request_id)
        .groupBy("resolved_product_id")
        .agg(F.max("request_id").alias("latest"))
    )
    fault = F.when(F.col("request_id") < F.col("latest"), SUPERSEDED).otherwise(
        F.col("fault")
    )
    joined = skew_aware_join(
        resolved, latest_per_product, "resolved_product_id", "left"
    )
    return joined.withColumn("fault", fault).select(resolved.columns)
