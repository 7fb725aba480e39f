"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.operators.customers import summarize_purchases
from tillkeeper.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "number_of_orders", "total_spent")


def segment_customers(
    accounts: DataFrame, orders: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Assign each account with an order to a k-means segment; segment 1 has the highest spend.

    Features are log-transformed and standardised, so that neither their scale nor a few very
    large customers dominate the clustering.
    """
    rfm = materialize(
        summarize_purchases(orders)
        .join(accounts, "customer_id", "left_semi")
        .withColumn("recency_days", F.date_diff(F.lit(as_of), "last_order_date"))
        .select("customer_id", *RFM_FEATURES)
    )
    log_features = [F.log1p(F.greatest(feature, F.lit(0))) for feature in RFM_FEATURES]
    feature_stats = (
        F.array(*map(agg_func, log_features)) for agg_func in (F.avg, F.stddev_pop)
    )
    means, stddevs = rfm.agg(*feature_stats).first()
    if None in means:
        return rfm.withColumn("segment", F.lit(1))

    scaled_features = (
        (value - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    )
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01).fit(features_df)
    centroid_spend = [
        centroid[RFM_FEATURES.index("total_spent")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: -centroid_spend[cluster]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(*rfm.columns, segment.alias("segment"))
