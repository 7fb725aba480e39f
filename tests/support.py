"""Helpers for building small tables and comparing results."""

import importlib.util
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Disable automatic broadcast joins and shuffle partition coalescing so that small tables are
# executed like large ones. The time zone observes DST, which must not affect any result.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

_YEAR_ARGS = dict(start=date(2013, 1, 1), end=date(2013, 12, 31))
_RUN_TIME_ARGS = dict(run_time=datetime(2014, 7, 1))
_USER_ARGS = _RUN_TIME_ARGS | dict(user="tester")
_WEEK_ENDS = (datetime(2014, 7, 8), datetime(2014, 7, 15), datetime(2014, 7, 22))

# Plan arguments that the reference SQL assumes. Chosen to fit the sample data, which ends in 2014.
SQL_ARGUMENTS = {
    "monthly_sales_report": _YEAR_ARGS,
    "top_products_report": _YEAR_ARGS,
    "salesperson_performance": _YEAR_ARGS,
    "orders_in_range": _YEAR_ARGS,
    "year_to_date_sales": dict(run_time=datetime(2014, 6, 16, 9, 30)),
    "salesperson_quota_progress": dict(year=2013),
    "salesperson_revenue": dict(since=date(2012, 1, 1)),
    "measure_layout_gain": dict(year=2013, since=date(2012, 1, 1)),
    "refresh_monthly_sales": dict(
        load_ends=(datetime(2013, 7, 1), datetime(2014, 1, 1))
    ),
    "onboard_customers": _RUN_TIME_ARGS,
    "new_customer_profiles": _RUN_TIME_ARGS,
    "inactive_customers_preview": _RUN_TIME_ARGS,
    "archive_threshold_impact": _RUN_TIME_ARGS,
    "archival_counts": _RUN_TIME_ARGS,
    "archive_inactive_customers": _USER_ARGS | dict(preview=False),
    "scale_product_prices": _USER_ARGS
    | dict(
        condition="startswith(lower(product_name), 'mountain')", factor=Decimal("1.20")
    ),
    "repricing_revenue_impact": dict(year=2013),
    "run_daily_changes": _USER_ARGS,
    "full_backup": dict(name="full_20140701"),
    "differential_backup": dict(taken_at=_WEEK_ENDS[1]),
    "log_backup": dict(taken_at=_WEEK_ENDS),
    "restore_database": dict(differential_at=_WEEK_ENDS[1]),
    "restore_differential": dict(taken_at=_WEEK_ENDS[:2]),
    "point_in_time_restore": dict(moment=datetime(2014, 7, 17)),
    "predict_customer_inactivity": dict(as_of=datetime(2013, 7, 1)),
    "forecast_monthly_sales": dict(first_month=date(2014, 1, 1)),
    "predict_long_running_queries": dict(train_before=_WEEK_ENDS[2]),
    "segment_customers": _RUN_TIME_ARGS,
}

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Outage(Exception):
    """Raised deliberately by a test to simulate a failure."""


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return a multiset of row reprs for order-insensitive comparison."""
    return Counter(map(repr, collect_tuples(df, *columns)))


def lookup(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Collect one or more columns into a dict keyed by `key_column`, which must be unique."""
    rows = collect_tuples(df, key_column, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture the physical plan of each Parquet write in the block, grouped by session."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans[writer._spark].append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def track_rows_moved(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows shuffled or written per stage in the block. The list is populated on exit."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track input rows scanned per stage in the block. The list is populated on exit."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _track_stage_metric(spark: SparkSession, measure: Callable) -> Iterator[list[int]]:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    metrics = []
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            metrics.append(
                measure(jvm_context.statusStore().lastStageAttempt(stage_id))
            )


@contextmanager
def failing_once(
    owner: object, name: str, when: Callable = lambda *args: True
) -> Iterator[None]:
    """Patch `owner.name` to raise `Outage` on the first call whose args satisfy `when`."""
    original, raised = getattr(owner, name), []

    def fail_or_delegate(*args, **kwargs):
        if not raised and when(*args):
            raised.append(name)
            raise Outage(name)
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_or_delegate):
        yield
    assert raised


@contextmanager
def stopped_in(
    owner: object, name: str, when: Callable = lambda *args: True
) -> Iterator[None]:
    """Inject a failure with `failing_once` and assert that it propagates out of the block."""
    with failing_once(owner, name, when), pytest.raises(Outage):
        yield


def bind_sql_arguments(plan: Callable) -> Callable:
    """Bind the plan's `SQL_ARGUMENTS` so it does not depend on the current time or user."""
    return partial(plan, **SQL_ARGUMENTS.get(plan.__name__, {}))


def get_reference_sql(plan: Callable) -> str | None:
    """Return the plan's reference SQL from its sibling `_sql` module, or None if it has none."""
    if importlib.util.find_spec(f"{plan.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows exactly match the result of `sql` in DuckDB."""
    connection = database(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, DUCKDB_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert result_df.dtypes == expected_dtypes

    actual = collect_tuples(result_df)
    expected = connection.execute(sql).fetchall()
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
    if ordered:
        assert actual == expected
