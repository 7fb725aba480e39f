"""Logistic regression with a base-rate fallback for empty or single-class training data."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null
from tillkeeper.sources.scratch import materialize

# Floating-point sums depend on partitioning, so scores are rounded to keep them reproducible.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier that predicts the base rate if training lacked either class."""

    model: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the positive-class probability predicted from `features`."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
        return self.model.transform(df).select(
            *df.columns, probability.alias(output_col)
        )


def fit(train_df: DataFrame, penalty: float) -> Classifier:
    """Fit a classifier on rows with a `features` vector, boolean `label` and `count` weight."""
    train_df = materialize(
        train_df.select("features", F.col("label").cast("double"), "count")
    )
    n_samples, n_positives = train_df.agg(
        zero_if_null(F.sum("count")),
        zero_if_null(F.sum(F.col("count") * F.col("label"))),
    ).first()
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(train_df) if 0 < n_positives < n_samples else None
    return Classifier(model, base_rate=(n_positives + 1) / (n_samples + 2))
