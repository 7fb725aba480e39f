"""Validate sketches against exact counts and models against held-out labels."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.samples import LOOKUPS
from tests.support import database, bind_sql_arguments, lookup, collect_tuples
from tillkeeper.models import forecast, inactivity, long_queries
from tillkeeper.plans import estimates, monitoring, security
from tillkeeper.sources.tables import read_table, read_tables

PLANS_WITHOUT_SQL = [
    estimates.approx_unique_customers,
    estimates.approx_best_sellers,
    estimates.approx_query_time_percentiles,
    estimates.predict_customer_inactivity,
    estimates.forecast_monthly_sales,
    estimates.predict_long_running_queries,
    estimates.segment_customers,
    estimates.detect_unusual_changes,
    monitoring.recommend_layouts,
    security.role_read_test,
]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    return database(data_dir).execute(sql).fetchall()


def as_pandas(df):
    return pd.DataFrame(collect_tuples(df), columns=df.columns)


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_edge_cases_produce_no_nulls_and_empty_input_produces_no_rows(
    spark, odd_dir, empty_dir, plan
):
    edge_case_df = bind_sql_arguments(plan)(spark, odd_dir)
    empty_df = bind_sql_arguments(plan)(spark, empty_dir)
    assert not as_pandas(edge_case_df).isna().any(axis=None)
    assert (empty_df.dtypes, collect_tuples(empty_df)) == (edge_case_df.dtypes, [])


def test_approx_unique_customers_is_within_five_percent(spark, data_dir):
    result = estimates.approx_unique_customers(spark, data_dir)
    actual = lookup(result, *result.columns)
    expected = run_reference_sql(
        data_dir,
        """SELECT period, count(*), count(DISTINCT customer_id) FROM order_headers,
           unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) p(period)
           GROUP BY 1""",
    )
    assert actual == {
        p: (orders, pytest.approx(n, rel=0.05, abs=2)) for p, orders, n in expected
    }


def test_best_sellers_are_exactly_the_products_meeting_the_share_threshold(
    spark, data_dir
):
    assert collect_tuples(
        estimates.approx_best_sellers(spark, data_dir)
    ) == run_reference_sql(
        data_dir,
        """SELECT product_id, sum(order_qty) AS units, sum(units) OVER () AS total
           FROM order_details WHERE order_qty > 0 GROUP BY 1 QUALIFY 500 * units >= total
           ORDER BY units DESC, product_id""",
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT start_time::DATE, command_type, list(elapsed_ms ORDER BY elapsed_ms)
           FROM (SELECT DISTINCT * FROM query_log) WHERE is_user_process GROUP BY ALL""",
    )
    actual = sorted(
        collect_tuples(estimates.approx_query_time_percentiles(spark, data_dir))
    )
    for row, (day, command, durations) in zip(actual, sorted(expected), strict=True):
        assert row[:3] == (day, command, len(durations))
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(durations)), 1)
            assert (
                value
                in durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(durations))
                ]
            )


def test_inactivity_scores_meet_baselines_without_future_data_leakage(spark, small_dir):
    predictions = as_pandas(
        bind_sql_arguments(estimates.predict_customer_inactivity)(spark, small_dir)
    )
    scores = predictions.inactivity_score
    labels = predictions.went_inactive
    recency = run_reference_sql(
        small_dir,
        """SELECT customer_id, -epoch(max(order_date)) FROM order_headers
           SEMI JOIN customer_accounts USING (customer_id)
           WHERE order_date < '2013-07-01' GROUP BY 1""",
    )
    assert sorted(predictions.customer_id) == sorted(dict(recency))
    baseline_auc = roc_auc(predictions.customer_id.map(dict(recency)), labels)
    assert roc_auc(scores, labels) >= baseline_auc - 0.03
    assert ((scores - labels) ** 2).mean() < labels.var(ddof=0)

    accounts, orders = read_tables(
        spark, small_dir, "customer_accounts", "order_headers"
    )
    past_orders = orders.where("order_date < '2013-07-01'")
    past_only_result = inactivity.predict_inactivity(
        accounts, past_orders, datetime(2013, 7, 1)
    )
    assert sorted(collect_tuples(past_only_result)) == sorted(
        zip(predictions.customer_id, scores, [True] * len(scores))
    )


def test_inactivity_model_learns_a_synthetic_pattern(spark, shop):
    # Each year's one-time buyers have the same order recency as the repeat customers.
    years = range(2010, 2015)
    repeat_orders = [
        (n, f"{year}-0{month}-01")
        for n in range(20)
        for year in years
        for month in (2, 6)
    ]
    one_time_orders = [
        (100 * year + n, f"{year}-06-01") for n in range(10) for year in years
    ]
    boundary_orders = [
        (-1, "2013-06-30 23:59:59.999999"),
        (-1, "2014-07-01"),
        (-2, "2013-07-01"),
    ]
    orders = repeat_orders + one_time_orders + boundary_orders
    input_dir = shop(
        customer_accounts=[
            dict(customer_id=customer) for customer in [*dict(orders), 999]
        ],
        order_headers=[
            dict(sales_order_id=order_id, customer_id=customer, order_date=day)
            for order_id, (customer, day) in enumerate([*orders, (404, "2012-01-01")])
        ],
    )
    result = bind_sql_arguments(estimates.predict_customer_inactivity)(spark, input_dir)
    predictions = lookup(result, *result.columns)
    assert predictions.pop(-1)[1] is True
    assert predictions.keys() == {
        customer for customer, day in repeat_orders + one_time_orders if day < "2013-07"
    }
    assert all(
        (score > 0.5) == inactive == (customer > 20)
        for customer, (score, inactive) in predictions.items()
    )


def test_forecast_beats_prior_year_mean_without_future_data_leakage(spark, medium_dir):
    result = bind_sql_arguments(estimates.forecast_monthly_sales)(spark, medium_dir)
    predictions = as_pandas(result)
    actual = predictions.actual_revenue.astype(float)
    means = run_reference_sql(
        medium_dir,
        """SELECT territory_id, sum(total_due) / 12 FROM order_headers
           JOIN customer_accounts USING (customer_id) WHERE year(order_date) = 2013 GROUP BY 1""",
    )
    baseline = predictions.territory_id.map(dict(means))
    assert (predictions.forecast_revenue - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()

    accounts, lookups = read_tables(spark, medium_dir, "customer_accounts", "lookups")
    past_orders = read_table(spark, medium_dir, "order_headers").where(
        "year(order_date) < 2014"
    )
    past_only_result = forecast.forecast_revenue(
        past_orders, accounts, lookups, date(2014, 1, 1)
    )
    assert sorted(collect_tuples(past_only_result)) == sorted(
        (*row[:4], 0) for row in collect_tuples(result)
    )


def test_forecast_extrapolates_trend_and_is_non_negative(spark, shop):
    revenue_fns = {1: lambda n: 100 + 10 * n, 2: lambda n: max(370 - 10 * n, 0)}
    orders = [
        dict(
            sales_order_id=100 * territory + n,
            customer_id=territory,
            order_date=datetime(2011 + n // 12, n % 12 + 1, 9),
            total_due=revenue_fn(n),
        )
        for territory, revenue_fn in revenue_fns.items()
        for n in range(42)
    ]
    accounts = [
        dict(customer_id=territory, territory_id=territory) for territory in revenue_fns
    ]
    input_dir = shop(lookups=LOOKUPS, order_headers=orders, customer_accounts=accounts)
    rows = collect_tuples(
        bind_sql_arguments(estimates.forecast_monthly_sales)(spark, input_dir)
    )
    assert len(rows) == 18
    for territory, year, month, predicted, actual in rows:
        expected = revenue_fns.get(territory, lambda n: 0)(35 + month)
        assert (year, predicted, actual) == (
            2014,
            pytest.approx(expected, abs=0.01),
            expected,
        )


def test_forecast_trains_on_full_order_history(spark, shop):
    input_dir = shop(
        lookups=LOOKUPS[:1],
        customer_accounts=[dict(customer_id=1, territory_id=1)],
        order_headers=[
            dict(
                sales_order_id=n,
                order_date=f"{1990 + n // 12}-{n % 12 + 1:02}-09",
                total_due=100,
            )
            for n in range(0, 220)
        ],
    )
    result = estimates.forecast_monthly_sales(spark, input_dir, date(2014, 1, 1))
    assert all(
        0 < predicted < 100
        for (predicted,) in collect_tuples(result, "forecast_revenue")
    )


def test_long_query_scores_beat_scan_baseline_without_label_leakage(spark, small_dir):
    predictions = as_pandas(
        bind_sql_arguments(estimates.predict_long_running_queries)(spark, small_dir)
    )
    scan_flags = run_reference_sql(
        small_dir,
        """SELECT query_id, coalesce('scan' IN [a.access_kind FOR a IN accesses], false)::INT
           FROM query_log WHERE is_user_process AND start_time >= '2014-07-22'""",
    )
    assert sorted(predictions.query_id) == sorted(dict(scan_flags))
    baseline_auc = roc_auc(
        predictions.query_id.map(dict(scan_flags)), predictions.ran_long
    )
    assert roc_auc(predictions.long_score, predictions.ran_long) > baseline_auc

    log_df = read_table(spark, small_dir, "query_log")
    masked_df = log_df.withColumn(
        "elapsed_ms", F.expr("if(start_time < '2014-07-22', elapsed_ms, 0)")
    )
    input_df = masked_df.drop(
        "cpu_ms", "logical_reads", "page_writes", "query_status", "blocked_by"
    )
    masked_result = long_queries.predict_long_queries(input_df, datetime(2014, 7, 22))
    assert lookup(masked_result, "query_id", "long_score") == dict(
        zip(predictions.query_id, predictions.long_score)
    )


def test_long_query_model_learns_slow_table_and_scores_unseen_or_null_values(
    spark, shop
):
    def make_query(table, day, elapsed_ms=1):
        accesses = table and [dict(table_name=table, access_kind="scan"), None]
        return dict(
            accesses=accesses, start_time=f"2014-07-{day}", elapsed_ms=elapsed_ms
        )

    test_rows = [make_query(table, 22) for table in ("Large", "Small", "New", None)]
    train_rows = [make_query("Large", 21, 30_001), make_query("Small", 21, 30_000)] * 30
    log = [
        row | dict(query_id=query_id)
        for query_id, row in enumerate(test_rows + train_rows)
    ]
    result = bind_sql_arguments(estimates.predict_long_running_queries)(
        spark, shop(query_log=log * 2)
    )
    large_score, small_score, *unseen_scores = (
        score for _, score, _ in sorted(collect_tuples(result))
    )
    assert (
        small_score < 0.1 < min(unseen_scores) <= max(unseen_scores) < 0.9 < large_score
    )
    assert len(unseen_scores) == 2


def test_segments_are_compact_and_ordered_by_spend(spark, small_dir):
    customers = as_pandas(
        bind_sql_arguments(estimates.segment_customers)(spark, small_dir)
    )
    features = np.log1p(
        customers[["recency_days", "number_of_orders", "total_spent"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(customers)), customers.segment - 1
    ]

    assert list(centroids.sort_values("total_spent").index) == [5, 4, 3, 2, 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features.values**2).sum()


def test_customers_with_identical_features_share_a_segment(spark, shop):
    input_dir = shop(
        customer_accounts=[dict(customer_id=n) for n in range(4)],
        order_headers=[
            dict(sales_order_id=n, customer_id=n, total_due=-3) for n in (0, 1, 2, 9)
        ],
    )
    result = bind_sql_arguments(estimates.segment_customers)(spark, input_dir)
    assert sorted(collect_tuples(result)) == [(n, 422, 1, -3, 1) for n in range(3)]


def test_daily_anomalies_are_detected_against_a_per_user_baseline(spark, shop):
    update_images = dict(old_row={}, new_row={})
    start_ts = datetime(2014, 7, 1, 12)
    activity = [("service", day, 200 + day, update_images) for day in range(20)]
    activity += [
        (f"clerk_{n}", day, 1 + (n + day) % 3, update_images)
        for n in range(30)
        for day in range(20)
    ]
    activity += [
        ("clerk_1", 20, 200, update_images),
        ("clerk_2", 20.6, 9, update_images),
        ("newcomer", 3, 2, update_images),
    ]
    activity += [("service", 20, 200, dict(old_row={}))]
    feed = [
        row_images | dict(action_user=user, action_ts=start_ts + timedelta(day))
        for user, day, count, row_images in activity
        for _ in range(count)
    ]
    input_dir = shop(change_feed=[row | dict(seq=seq) for seq, row in enumerate(feed)])
    anomalies_df = estimates.detect_unusual_changes(spark, input_dir).where(
        "is_unusual"
    )
    assert lookup(anomalies_df, "action_user", "action_date", "measure") == {
        "clerk_1": (date(2014, 7, 21), "changes"),
        "clerk_2": (date(2014, 7, 22), "night_changes"),
        "service": (date(2014, 7, 21), "deletes"),
    }
