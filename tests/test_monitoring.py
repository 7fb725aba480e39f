"""Tests for monitoring reports against hand-computed results. All query text is synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support import lookup, collect_tuples
from tillkeeper.plans import monitoring


def test_long_running_queries_applies_exclusive_threshold_and_session_filter(
    spark, shop
):
    queries = {1: (1, 2000), 2: (1, 2001), 3: (2, 9000), 4: (3, 5000)}
    query_log = [
        dict(
            query_id=query_id, session_id=session_id, elapsed_ms=ms, sql_text="SELECT 1"
        )
        for query_id, (session_id, ms) in queries.items()
    ]
    report_df = monitoring.long_running_queries(
        spark, shop(query_log=query_log), 2, exclude_session=2
    )
    assert collect_tuples(report_df, "query_id", "elapsed_seconds") == [
        (4, 5.0),
        (2, 2.001),
    ]


def test_back_to_back_queries_are_not_concurrent(spark, shop):
    queries = [
        ("09:59", 3_720_000),
        ("10:10", 60_000),
        ("10:11:00.000900", 60_000),
        ("11:59", 60_000),
    ]
    query_log = [
        dict(query_id=query_id, start_time=f"2014-07-01 {start}", elapsed_ms=ms)
        for query_id, (start, ms) in enumerate(queries)
    ]
    hours = collect_tuples(
        monitoring.peak_query_concurrency(spark, shop(query_log=query_log))
    )
    assert sorted((start.hour, *metrics) for start, *metrics in hours) == [
        (9, 1, 1, 60_000),
        (10, 3, 2, 3_720_000),
        (11, 2, 1, 120_000),
    ]


def test_fragmentation_thresholds_are_exclusive_and_configurable(spark, shop):
    def make_layout_files(name, file_count, overlap_count):
        return [
            dict(
                layout_name=name,
                min_key=10 * n - (0 < n <= overlap_count),
                max_key=10 * n + 10,
            )
            for n in range(file_count)
        ]

    layout_specs = {"a": (20, 1), "b": (10, 1), "c": (9, 1), "d": (10, 3), "e": (8, 7)}
    files = [
        row
        for name, spec in layout_specs.items()
        for row in make_layout_files(name, *spec)
    ]
    data_dir = shop(
        layout_files=[row | dict(file_id=file_id) for file_id, row in enumerate(files)]
    )
    columns = "layout_name", "fragmentation_pct", "recommended_action"
    assert collect_tuples(
        monitoring.layout_fragmentation(spark, data_dir), *columns
    ) == [
        ("d", 30, "REBUILD (ONLINE = ON)"),
        ("c", Decimal("11.11"), "REORGANIZE"),
    ]
    by_layout = lookup(
        monitoring.layout_fragmentation(spark, data_dir, threshold=1, min_files=7),
        *columns,
    )
    assert (by_layout["a"], by_layout["b"], by_layout["e"][0]) == (
        (5, "OK"),
        (10, "REORGANIZE"),
        87.5,
    )


def test_dashboard_records_run_time_in_column_metadata(spark, empty_dir):
    report_df = monitoring.performance_dashboard(
        spark, empty_dir, datetime(2014, 7, 9, 8, 5, 3, 77)
    )
    assert report_df.schema["metric_value"].metadata == {
        "run_time": "2014-07-09 08:05:03"
    }


def test_table_sizes_count_only_non_empty_files(spark, shop):
    data_dir = shop(
        products=[dict(product_id=1)], order_details=[dict(sales_order_id=1)] * 3
    )
    file_sizes_mb = {
        path.stem: path.stat().st_size / 2**20 for path in Path(data_dir).iterdir()
    }
    sizes_df = monitoring.table_storage_sizes(spark, data_dir)
    assert lookup(sizes_df, *sizes_df.columns) == {
        "products": (1, 1, file_sizes_mb["products"]),
        "order_details": (3, 1, file_sizes_mb["order_details"]),
        "total": (4, 2, file_sizes_mb["products"] + file_sizes_mb["order_details"]),
        **dict.fromkeys(
            ["order_headers", "customer_accounts", "persons", "lookups"], (0, 0, 0)
        ),
    }


def test_recommends_layouts_only_for_queries_that_benefit_from_sort_keys(spark, shop):
    statements = [
        (
            "SELECT Name, MAX(Spent) FROM Sales.Customer WHERE Born > 5 AND City = 'a''b'",
            "scan",
        ),
        (
            "/* x */ select Zip\nfrom sales.customer where city IN ('c', 'd') and born <= @p",
            "scan",
        ),
        (
            "SELECT c.Name FROM Sales.Customer c JOIN Shop s ON s.Id = c.Shop WHERE s.N = 1",
            "scan",
        ),
        ("SELECT Name FROM Sales.Customer WHERE DAY(Born) = 5", "scan"),
        ("SELECT Name FROM Sales.Customer WHERE Street LIKE '%road'", "scan"),
        ("DELETE Sales.Customer WHERE Id = 7 OPTION (MAXDOP 4)", "scan"),
        ("SELECT Name FROM Sales.Customer WHERE Id = 8", "seek"),
        ("not a ( statement '", "scan"),
        (None, "scan"),
    ]
    query_log = [
        dict(
            query_id=query_id,
            sql_text=sql_text,
            start_offset=0,
            end_offset=-1,
            elapsed_ms=40_000,
            accesses=[
                dict(schema_name="Sales", table_name="Customer", access_kind=kind),
                None,
            ]
            * 2,
        )
        for query_id, (sql_text, kind) in enumerate(statements)
    ]
    data_dir = shop(query_log=query_log * 2, layout_files=[dict(file_id=1)])
    columns = (
        "sort_keys",
        "extra_columns",
        "long_queries",
        "total_elapsed_ms",
        "table_size_mb",
    )
    assert collect_tuples(monitoring.recommend_layouts(spark, data_dir), *columns) == [
        ("city,born", "name,spent,zip", 2, 80_000, 1.0),
        ("shop", "name", 1, 40_000, 1.0),
    ]
