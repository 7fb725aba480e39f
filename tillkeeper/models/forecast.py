"""Monthly revenue forecasts from per-territory linear trends and pooled multiplicative seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.functions.dates import month_number
from tillkeeper.functions.money import sum_money, zero_if_null
from tillkeeper.operators.lookups import get_territories
from tillkeeper.sources.scratch import materialize


def forecast_revenue(
    orders: DataFrame,
    accounts: DataFrame,
    lookups: DataFrame,
    first_month: date,
    horizon_months: int = 6,
) -> DataFrame:
    """Return forecast and actual revenue per territory for `horizon_months` from `first_month`.

    The model is fit on all orders before `first_month`, starting at each territory's first sale.
    Seasonality is pooled because a single territory's series is too noisy to estimate it.
    """
    origin = month_number(F.lit(first_month))
    step = F.col("step")
    revenue = materialize(
        orders.groupBy(
            "customer_id", (month_number("order_date") - origin).alias("step")
        )
        .agg(F.sum("total_due").alias("revenue"))
        .join(accounts, "customer_id")
        .groupBy("territory_id", "step")
        .agg(sum_money("revenue").alias("revenue"))
    )
    # From here on, the grain is one row per territory and month, regardless of order volume.
    first_sales = revenue.groupBy("territory_id").agg(F.min("step").alias("first_step"))
    has_sales_history = step >= F.col("first_step")
    series = (
        get_territories(lookups)
        .join(first_sales, "territory_id", "left")
        .withColumn(
            "steps",
            F.sequence(F.least("first_step", F.lit(0)), F.lit(horizon_months - 1)),
        )
        .withColumn("step", F.explode("steps"))
        .join(revenue, ["territory_id", "step"], "left")
        .withColumns(
            {
                "sales_year": F.floor((origin + step) / 12).cast("int"),
                "sales_month": (origin + step) % 12 + 1,
                "known": F.when(
                    (step < 0) & has_sales_history,
                    zero_if_null("revenue").cast("double"),
                ),
            }
        )
    )
    observed = F.col("known")
    month_window = Window.partitionBy("sales_month")
    seasonal_index = F.try_divide(
        F.sum(observed).over(month_window), F.sum("fitted").over(month_window)
    )
    forecast = _linear_trend(F.try_divide(observed, "season")) * F.col("season")
    return (
        series.withColumn(
            "fitted",
            F.when(observed.isNotNull(), F.greatest(_linear_trend(observed), F.lit(0))),
        )
        .withColumn("season", F.coalesce(seasonal_index, F.lit(1.0)))
        .withColumn("forecast_revenue", F.round(F.greatest(forecast, F.lit(0.0)), 2))
        .filter(step >= 0)
        .select(
            "territory_id",
            "sales_year",
            "sales_month",
            "forecast_revenue",
            zero_if_null("revenue").alias("actual_revenue"),
        )
    )


def _linear_trend(value: Column) -> Column:
    """Fit a per-territory linear trend to the non-null values and evaluate it at each row's month.

    The least-squares slope is shrunk by t^2 / (1 + t^2), where t is its t-statistic. This pulls
    short or noisy series toward their mean while preserving strong trends.
    """
    territory_window = Window.partitionBy("territory_id")
    step = F.col("step")
    mean_value, mean_step, slope, r_squared, count = (
        agg_func(value, step).over(territory_window)
        for agg_func in (
            F.regr_avgy,
            F.regr_avgx,
            F.regr_slope,
            F.regr_r2,
            F.regr_count,
        )
    )
    scaled_r_squared = (count - 2) * r_squared
    shrunk_slope = zero_if_null(
        slope * F.try_divide(scaled_r_squared, scaled_r_squared + 1 - r_squared)
    )
    return mean_value + shrunk_slope * (step - mean_step)
