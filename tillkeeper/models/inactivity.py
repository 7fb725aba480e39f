"""Customer inactivity (churn) prediction."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import moment, months_before
from tillkeeper.models import logistic

FEATURES = ("recency_days", "tenure_days", "orders", "recent_orders")


def predict_inactivity(
    accounts: DataFrame, orders: DataFrame, as_of: datetime, horizon_months: int = 12
) -> DataFrame:
    """Predict the probability that an account places no orders within `horizon_months` of `as_of`.

    Only accounts with an order before `as_of` are scored. The model is trained on a snapshot one
    horizon earlier, so orders on or after `as_of` cannot leak into the scores. Those orders only
    determine `went_inactive`, the ground-truth label for evaluation.
    """
    train_snapshot = _build_labeled_features(
        accounts, orders, months_before(as_of, horizon_months), horizon_months
    )
    train_df = train_snapshot.withColumns(
        {"label": F.col("went_inactive"), "count": F.lit(1)}
    )
    return (
        logistic.fit(train_df, penalty=0.001)
        .score(
            _build_labeled_features(accounts, orders, as_of, horizon_months),
            "inactivity_score",
        )
        .select("customer_id", "inactivity_score", "went_inactive")
    )


def _build_labeled_features(
    accounts: DataFrame, orders: DataFrame, as_of: datetime, horizon_months: int
) -> DataFrame:
    """Build point-in-time features at `as_of`, labeled by inactivity in the next `horizon_months`."""
    order_date = F.col("order_date")
    is_before_cutoff = order_date < moment(as_of)
    days_ago = F.when(is_before_cutoff, F.date_diff(F.lit(as_of.date()), order_date))
    return (
        orders.filter(order_date < moment(months_before(as_of, -horizon_months)))
        .groupBy("customer_id")
        .agg(
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count_if(is_before_cutoff).alias("orders"),
            F.count_if(
                is_before_cutoff
                & (order_date >= moment(months_before(as_of, horizon_months)))
            ).alias("recent_orders"),
            F.bool_and(is_before_cutoff).alias("went_inactive"),
        )
        .filter(F.col("orders") > 0)
        .join(accounts, "customer_id", "left_semi")
        .withColumn("features", array_to_vector(F.array(*map(F.log1p, FEATURES))))
    )
