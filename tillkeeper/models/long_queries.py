"""Predict long-running queries from features available at query start."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import moment
from tillkeeper.models import logistic
from tillkeeper.operators.workload import (
    LONG_QUERY_SECONDS,
    ran_longer_than,
    filter_user_queries,
)

NUM_HASHED_FEATURES = 2**14


def predict_long_queries(
    query_log: DataFrame, train_before: datetime, seconds: float = LONG_QUERY_SECONDS
) -> DataFrame:
    """Predict the probability that each user query from `train_before` on exceeds `seconds`.

    The model is trained on earlier queries, using only the command, database and planned accesses
    as features. `ran_long` holds the actual outcome.
    """
    queries = (
        filter_user_queries(query_log)
        .select(
            "query_id",
            "start_time",
            _query_feature_tokens().alias("traits"),
            ran_longer_than(seconds).alias("ran_long"),
        )
        .distinct()
    )
    is_training = F.col("start_time") < moment(train_before)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    # Most queries repeat a few patterns, so training on their counts is far cheaper than on rows.
    pattern_counts = (
        queries.filter(is_training)
        .groupBy("traits", F.col("ran_long").alias("label"))
        .count()
    )
    model = logistic.fit(hashing_tf.transform(pattern_counts), penalty=0.003)
    return model.score(
        hashing_tf.transform(queries.filter(~is_training)), "long_score"
    ).select("query_id", "long_score", "ran_long")


def _query_feature_tokens() -> Column:
    """Build coarse and fine-grained feature tokens, so queries on unseen tables can be scored."""

    def access_tokens(access: Column) -> Column:
        parts = [access[name] for name in ("access_kind", "schema_name", "table_name")]
        return F.array(
            F.concat_ws(":", F.lit("kind"), parts[0]),
            F.concat_ws(":", *parts, access["layout_name"], access["permission_name"]),
        )

    base_tokens = F.array(
        F.concat_ws(":", F.lit("command"), "command_type"),
        F.concat_ws(":", F.lit("database"), "database_name"),
    )
    return F.coalesce(
        F.concat(base_tokens, F.flatten(F.transform("accesses", access_tokens))),
        base_tokens,
    )
