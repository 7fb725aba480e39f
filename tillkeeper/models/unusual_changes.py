"""Anomaly detection on each login's daily change activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.operators.audit import (
    is_delete,
    is_large_price_move,
    is_sensitive_update,
)
from tillkeeper.sources.scratch import materialize

WORKING_HOURS = (6, 21)

# Weight of the global prior, in days of a login's own history. It stabilises the variance of logins
# with little history, and barely shifts the mean of busy service accounts.
MEAN_PRIOR_DAYS = 0.25
VARIANCE_PRIOR_DAYS = 3
# On the log scale. Prevents a login's first single deletion from being flagged as an anomaly.
MIN_STDDEV = 0.3


def score_daily_anomalies(feed: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return one row per login and active day, ordered by descending anomaly score.

    Each daily metric is log-transformed and compared with the login's other active days
    (leave-one-out), so a spike cannot inflate its own baseline. `anomaly_score` is the highest
    z-score, `measure` names the metric that produced it and `usual_value` is its expected value.
    """
    change_flags = {
        "deletes": is_delete(),
        "night_changes": ~F.hour("action_ts").between(*WORKING_HOURS),
        "owner_changes": is_sensitive_update(),
        "large_price_moves": is_large_price_move(),
    }
    measures = ["changes", "statements", *change_flags]
    daily_counts = materialize(
        feed.withColumns(
            change_flags | {"action_date": F.col("action_ts").cast("date")}
        )
        .select("seq", "action_user", "action_date", "statement_id", *change_flags)
        .distinct()
        .groupBy("action_user", "action_date")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("statement_id").alias("statements"),
            *(F.count_if(flag).alias(flag) for flag in change_flags),
        )
    )
    global_stats = daily_counts.agg(
        *(F.struct(F.avg(F.log1p(m)), F.var_pop(F.log1p(m))).alias(m) for m in measures)
    ).first()
    top_anomaly = F.greatest(
        *(_score_measure(measure, *global_stats[measure]) for measure in measures)
    )
    return (
        daily_counts.withColumn("worst", top_anomaly)
        .select(*daily_counts.columns, "worst.*")
        .withColumn("is_unusual", F.col("anomaly_score") >= threshold)
        .orderBy(F.desc("anomaly_score"), "action_user", "action_date")
    )


def _score_measure(
    measure: str, global_mean: float | None, global_variance: float | None
) -> Column:
    # Each login has one row per day, so window partition size is bounded by the date range.
    login_window = Window.partitionBy("action_user")
    log_value = F.log1p(measure)
    baseline_days = F.count("*").over(login_window) - 1
    baseline_sum = F.sum(log_value).over(login_window) - log_value
    baseline_sum_sq = F.sum(log_value**2).over(login_window) - log_value**2
    sum_sq_deviations = baseline_sum_sq - baseline_sum**2 / F.greatest(
        baseline_days, F.lit(1)
    )

    mean = (baseline_sum + MEAN_PRIOR_DAYS * F.lit(global_mean)) / (
        baseline_days + MEAN_PRIOR_DAYS
    )
    variance = (sum_sq_deviations + VARIANCE_PRIOR_DAYS * F.lit(global_variance)) / (
        baseline_days + VARIANCE_PRIOR_DAYS
    )
    z_score = (log_value - mean) / F.sqrt(F.greatest(variance, F.lit(MIN_STDDEV**2)))
    return F.struct(
        F.round(z_score, 2).alias("anomaly_score"),
        F.lit(measure).alias("measure"),
        F.round(F.expm1(mean), 1).alias("usual_value"),
    )
