"""Tests that every plan with reference SQL returns exactly the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    bind_sql_arguments,
    physical_plan,
    get_reference_sql,
    written_plans,
)
from tillkeeper.cli import discover_plans

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]

ORDERED_PLANS = {
    "monthly_sales_report",
    "year_to_date_sales",
    "top_products_report",
    "salesperson_performance",
    "orders_in_range",
    "product_search",
    "salesperson_revenue",
    "repeat_customers",
    "repricing_revenue_impact",
    "inactive_customers_preview",
    "run_daily_changes",
    "recent_audit",
    "role_members",
    "long_running_queries",
    "slow_query_shapes",
    "quietest_upkeep_hours",
    "head_blockers",
    "storage_usage",
    "layout_fragmentation",
    "layout_usage",
    "unused_layouts",
}

# Maps each case to its dataset fixture name and Spark session config overrides.
CASES = {
    "shop": ("small_dir", {}),
    "odd_rows_as_on_a_cluster": ("odd_dir", CLUSTER_LIKE_CONF),
    "empty": ("empty_dir", {}),
}


def check(spark, name, data_dir, written):
    result_df = bind_sql_arguments(PLANS[name])(spark, data_dir)
    assert_matches_sql(
        result_df,
        get_reference_sql(PLANS[name]),
        data_dir,
        ordered=name in ORDERED_PLANS,
    )
    for plan in (physical_plan(result_df), *written.pop(spark, [])):
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since each leaves most cores idle on small tables."""
    selected_params = [
        i.callspec.params for i in request.session.items if i.parent is request.node
    ]
    with written_plans() as plans_by_session, ThreadPoolExecutor(5) as pool:
        futures = {}
        for params in selected_params:
            fixture_name, conf = CASES[params["case"]]
            session = spark.newSession()
            for key, value in conf.items():
                session.conf.set(key, value)
            args = (
                session,
                params["name"],
                request.getfixturevalue(fixture_name),
                plans_by_session,
            )
            futures[params["name"], params["case"]] = pool.submit(check, *args)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(checks, name, case):
    checks[name, case].result()
