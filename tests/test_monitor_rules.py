"""Tests for monitors, access reports and integrity checks against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from tests.samples import CUSTOMER, LOOKUPS, PRODUCT, make_grant
from tests.support import lookup, physical_plan, collect_tuples
from tillkeeper.plans import monitoring, security, upkeep


def make_access_rows(layout_name, *access_kinds):
    target = dict(schema_name="Sales", table_name="Customer", layout_name=layout_name)
    return [target | dict(access_kind=kind) for kind in access_kinds]


def test_role_members_lists_only_direct_members_of_existing_roles(spark, shop):
    principals = [
        dict(principal_name="SalesRole", principal_type="ROLE"),
        dict(principal_name="HRRole", principal_type="ROLE"),
        dict(principal_name="team", principal_type="ROLE", member_of=["HRRole"]),
        dict(
            principal_name="ann",
            member_of=["SalesRole", "SalesRole", "team", "DBA_Role"],
        ),
        dict(principal_name="bo", member_of=["salesrole", None]),
    ]
    assert collect_tuples(
        security.role_members(spark, shop(db_principals=principals))
    ) == [
        ("HRRole", "team", "ROLE"),
        ("SalesRole", "ann", "USER"),
    ]


def test_changes_require_grant_matching_action_and_table(spark, shop):
    update = dict(old_row={}, new_row={})
    insert = dict(new_row={})
    change_feed = [
        update | dict(seq=1, table_name=CUSTOMER),
        insert | dict(seq=2, table_name=CUSTOMER, action_ts="2014-07-01"),
        insert | dict(seq=3, table_name=CUSTOMER),
        update | dict(seq=4, action_user="SalesRole"),
        insert | dict(seq=5),
    ]
    principals = [
        dict(
            principal_name="SalesRole",
            principal_type="ROLE",
            permissions=[make_grant("UPDATE")],
        ),
        dict(
            principal_name="clerk",
            member_of=["SalesRole"],
            permissions=[make_grant("CONTROL", "Production")],
        ),
    ]
    data_dir = shop(
        change_feed=change_feed * 2, db_principals=principals, lookups=LOOKUPS
    )
    july_1 = datetime(2014, 7, 1)
    july_2 = datetime(2014, 7, 2)
    assert sorted(collect_tuples(security.unauthorized_changes(spark, data_dir))) == [
        ("SalesRole", PRODUCT, "UPDATE", 1, 1, july_2, july_2),
        ("clerk", CUSTOMER, "INSERT", 2, 1, july_1, july_2),
    ]


def test_maintenance_hours_sort_busiest_last(spark, shop):
    query_log = [
        dict(query_id=1, start_time="2014-07-06 23:50", elapsed_ms=30 * 60_000),
        dict(query_id=2, start_time="2014-07-14 00:10", elapsed_ms=60_000),
    ]
    hours = collect_tuples(
        monitoring.quietest_upkeep_hours(spark, shop(query_log=query_log))
    )
    assert (len(hours), hours[0]) == (168, (1, 1, 0, 0, 0))
    assert hours[-2:] == [(7, 23, 1, 1, 10 * 60_000), (1, 0, 2, 1, 21 * 60_000)]


def test_head_blockers_aggregate_entire_blocking_chain(spark, shop):
    blockers = {1: None, 2: 1, 3: 2, 4: 1, 5: 404, 6: 7, 7: 6}
    query_log = [
        dict(query_id=n, blocked_by=blockers[n], elapsed_ms=n, login_name="ann")
        for n in blockers
    ]
    assert collect_tuples(
        monitoring.head_blockers(spark, shop(query_log=query_log * 2))
    ) == [
        (1, "ann", 3, 2, 9),
        (404, None, 1, 1, 5),
    ]


def test_storage_usage_lists_total_then_data_files_then_other_files(spark, shop):
    files = [
        dict(file_id=1, file_name="a", file_type="LOG", size_pages=1),
        dict(file_id=2, file_name="c", used_pages=64),
        dict(file_id=3, file_name="b", used_pages=32, is_disabled=True),
    ]
    usage_df = monitoring.storage_usage(spark, shop(layout_files=files))
    assert collect_tuples(usage_df, "file_id", "file_count", "size_mb", "used_mb") == [
        (None, 3, 2.0078125, 0.75),
        (3, 1, 1.0, 0.25),
        (2, 1, 1.0, 0.5),
        (1, 1, 0.0078125, None),
    ]


def test_layout_usage_counts_repeated_accesses_but_deduplicates_queries(spark, shop):
    data_dir = shop(
        layout_files=[
            dict(file_id=n, layout_name=name, layout_type="NONCLUSTERED")
            for n, name in enumerate(["idle", "read", "written", "written"])
        ],
        query_log=[
            *[
                dict(
                    query_id=1,
                    accesses=make_access_rows("read", "seek", "seek", "update"),
                )
            ]
            * 2,
            dict(
                query_id=2,
                accesses=[None, *make_access_rows("written", "update", "update")],
            ),
            dict(
                query_id=3,
                accesses=make_access_rows("idle", "scan"),
                database_name="other",
            ),
        ],
    )
    usage_df = monitoring.layout_usage(spark, data_dir, names=("idle", "read"))
    assert [row[2:3] + row[4:] for row in collect_tuples(usage_df)] == [
        ("idle", None, None, None, None, None, None),
        ("read", 2, 0, 0, 1, datetime(2013, 5, 5), None),
    ]
    assert collect_tuples(monitoring.unused_layouts(spark, data_dir)) == [
        ("Sales", "Customer", "written", 2, 2, 2.0),
        ("Sales", "Customer", "idle", 0, 1, 1.0),
    ]


def test_detects_redundant_layouts(spark, shop):
    cases = [
        (dict(key_columns=["Id", "Line"], layout_type="CLUSTERED"), None),
        (
            dict(key_columns=["ID", None, "line", "Day"], layout_name="PK"),
            "clustered_key",
        ),
        (dict(key_columns=["Id"], extra_columns=["Any"]), "covered"),
        (dict(key_columns=["Day", "Shop"], extra_columns=["Sum"]), None),
        (dict(key_columns=["day", "shop"], extra_columns=["sum"]), "covered"),
        (
            dict(key_columns=["Day"], extra_columns=["Shop"], is_disabled=True),
            "covered",
        ),
        (dict(key_columns=["Day"], extra_columns=["Tax"]), None),
        (dict(key_columns=["Shop", "Day"], is_disabled=True), None),
        (dict(key_columns=["Shop"]), None),
        (dict(key_columns=["Day"], table_name="Other"), None),
        (dict(key_columns=[None]), None),
    ]
    data_dir = shop(
        layout_definitions=[
            layout | dict(layout_id=n) for n, (layout, _) in enumerate(cases)
        ],
        layout_files=[dict(file_id=1)],
        query_log=[
            dict(
                query_id=1, accesses=make_access_rows("PK", "seek", "lookup", "update")
            )
        ]
        * 2,
    )
    redundant_df = monitoring.redundant_layouts(spark, data_dir)
    expected_stats = {1: (1.0, 2, 1)}
    assert lookup(
        redundant_df, "layout_id", "reason", "size_mb", "user_reads", "user_updates"
    ) == {
        n: (reason, *expected_stats.get(n, (0, 0, 0)))
        for n, (_, reason) in enumerate(cases)
        if reason
    }


def test_maintenance_is_planned_only_above_ten_percent_fragmentation(spark, shop):
    overlapping_files = {"fine": (3,), "tangled": (3, 4), "broken": (1, 5, 9)}
    files = [
        dict(file_id=10 * layout_index + n, layout_name=name, max_key=10 * n + 10)
        | dict(min_key=10 * n - (n in overlapping_files[name]))
        for layout_index, name in enumerate(overlapping_files)
        for n in range(10)
    ]
    maintenance_df = upkeep.plan_layout_maintenance(spark, shop(layout_files=files))
    assert sorted(row[2:] for row in collect_tuples(maintenance_df)) == [
        ("broken", 30, "REBUILD", 10, 1280),
        ("tangled", 20, "REORGANIZE", 3, 384),
    ]


def test_reconciliation_reports_first_failed_check_per_order(spark, shop):
    data_dir = shop(
        order_headers=[
            dict(sales_order_id=n, sub_total=2, tax_amt=1, total_due=due)
            for n, due in ((1, 3), (2, 9), (3, 9), (4, 9))
        ],
        order_details=[
            dict(sales_order_id=n, line_total=total)
            for n, total in ((1, "1.99995"), (3, "1.999949"), (4, 1), (4, 1), (5, 7))
        ],
    )
    assert sorted(collect_tuples(upkeep.reconcile_order_totals(spark, data_dir))) == [
        (2, "no_lines", 0, None, 2),
        (3, "sub_total_mismatch", 1, Decimal("1.999949"), 2),
        (4, "total_due_mismatch", 2, 2, 2),
        (5, "no_header", 1, 7, None),
    ]


def test_integrity_check_scans_each_table_once(spark, shop):
    # Synthetic email addresses.
    data_dir = shop(
        lookups=LOOKUPS,
        persons=[
            dict(business_entity_id=1, emails=["a@x.y", "A@X.Y ", " ", " ", None])
        ],
        products=[
            dict(product_id=n, product_name=name)
            for n, name in enumerate(["Cap", "cap ", " cap"])
        ],
        customer_accounts=[
            dict(customer_id=1, person_id=1, territory_id=1),
            dict(customer_id=2, territory_id=4, account_number="ac"),
            dict(customer_id=3, store_id=1, account_number="other"),
        ],
        order_headers=[dict(sales_order_id=7)] * 2,
        order_details=[dict(sales_order_id=8)] * 3,
    )
    violations_df = upkeep.check_integrity(spark, data_dir)
    assert physical_plan(violations_df).count("ReadSchema") == 6
    assert sorted(collect_tuples(violations_df)) == [
        ("duplicate", "customer_accounts.account_number", "ac", 2),
        ("duplicate", "order_headers.sales_order_id", "7", 2),
        ("duplicate", "persons.emails", "a@x.y", 2),
        ("duplicate", "products.product_name", "cap", 2),
        ("missing", "customer_accounts.person_id", "2", 1),
        ("missing", "persons.last_name", "1", 1),
        ("orphan", "customer_accounts.territory_id", "4", 1),
        ("orphan", "order_details.sales_order_id", "8", 3),
    ]
