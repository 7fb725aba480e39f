"""Access report tests with manually computed results. All logins and grants are synthetic."""

from tests.samples import LOOKUPS, make_grant
from tests.support import database, lookup, collect_tuples
from tillkeeper.plans import security


def role(name, *grants, member_of=None):
    return dict(
        principal_name=name,
        principal_type="ROLE",
        permissions=list(grants),
        member_of=member_of,
    )


def test_direct_roles_are_effective_and_nested_roles_are_inherited(spark, shop):
    read_customers = make_grant("SELECT", "Sales", "Customer")
    principals = [
        dict(
            principal_name="ann",
            member_of=["team", "bob"],
            permissions=[read_customers],
        ),
        dict(principal_name="bob", permissions=[make_grant("UPDATE", "Sales", "Gone")]),
        role("team", read_customers, member_of=["b", "a"]),
        role("a", make_grant("DELETE", "Production"), member_of=["team"]),
        role("b", make_grant("DELETE", "Production"), read_customers),
    ]
    data_dir = shop(lookups=LOOKUPS, db_principals=principals)
    effective_df = security.get_effective_permissions(spark, data_dir)
    inherited_df = security.get_inherited_permissions(spark, data_dir)
    assert collect_tuples(effective_df) == [("ann", "Sales", "Customer", "SELECT")]
    assert collect_tuples(inherited_df) == [
        ("ann", "Production", "Product", "DELETE", 2, "a")
    ]
    assert lookup(
        security.redundant_grants(spark, data_dir), "principal_name", "reason"
    ) == {
        "ann": "held_through_role",
        "bob": "no_such_table",
    }


def test_table_with_null_schema_matches_across_grants(spark, shop):
    data_dir = shop(
        lookups=[dict(lookup_id=1, kind="table", lookup_name="Loose")],
        db_principals=[
            dict(
                principal_name="ann",
                member_of=["team"],
                permissions=[make_grant("SELECT")],
            ),
            dict(
                principal_name="bob",
                member_of=["DBA_Role"],
                permissions=[make_grant("SELECT")],
            ),
            role("team", member_of=["DBA_Role"]),
            role(
                "DBA_Role",
                make_grant("SELECT"),
                make_grant("INSERT"),
                make_grant("UPDATE"),
            ),
            role("HRRole", make_grant("DELETE")),
        ],
    )
    inherited_df = security.get_inherited_permissions(spark, data_dir)
    drift_df = security.detect_role_policy_drift(spark, data_dir).filter(
        "status <> 'standard'"
    )
    assert lookup(inherited_df, "permission_name", "user_name") == {
        "INSERT": "ann",
        "UPDATE": "ann",
    }
    assert collect_tuples(
        security.redundant_grants(spark, data_dir), "principal_name"
    ) == [("bob",)]
    assert sorted(collect_tuples(drift_df)) == [
        ("DBA_Role", None, "Loose", "DELETE", "missing", 2),
        ("HRRole", None, "Loose", "DELETE", "extra", 0),
    ]


def test_permissions_do_not_collide_with_many_tables_or_extreme_ids(spark, shop):
    table_ids = [-(2**63), -1, *range(40), 2**63 - 1]
    grants = {-1: "DELETE", 15: "DELETE", 16: "SELECT", -(2**63): "UPDATE"}
    reads = [
        dict(schema_name="s", table_name=str(n), permission_name="SELECT")
        for n in table_ids
    ]
    data_dir = shop(
        lookups=[
            dict(lookup_id=n, kind="table", lookup_name=str(n), scope_code="s")
            for n in table_ids
        ],
        db_principals=[
            dict(principal_name="ann", member_of=["team"]),
            role(
                "team",
                *(
                    make_grant(permission, "s", str(n))
                    for n, permission in grants.items()
                ),
            ),
        ],
        query_log=[dict(query_id=1, login_name="ann", accesses=reads)],
    )
    effective = lookup(
        security.get_effective_permissions(spark, data_dir),
        "table_name",
        "permission_name",
    )
    assert effective == {str(n): permission for n, permission in grants.items()}
    assert collect_tuples(
        security.check_access(spark, data_dir).filter("allowed"), "table_name"
    ) == [("16",)]
    assert collect_tuples(security.count_unused_permissions(spark, data_dir))[0][
        :5
    ] == ("ann", 4, 1, 3, 3)


def test_role_read_check_uses_only_direct_grants(spark, shop):
    data_dir = shop(
        lookups=LOOKUPS,
        db_principals=[
            role("SalesRole", make_grant("CONTROL")),
            role(
                "HRRole",
                make_grant("UPDATE", "HumanResources"),
                None,
                member_of=["SalesRole"],
            ),
            dict(principal_name="DBA_Role", permissions=[make_grant("CONTROL")]),
        ],
        persons=[dict(business_entity_id=n, person_type="SP") for n in (4, 9)],
    )
    results = [
        (*row[:4], sorted(row[4]))
        for row in collect_tuples(security.role_read_test(spark, data_dir))
    ]
    assert sorted(results) == [
        ("HRRole", "HumanResources.Employee", False, 0, []),
        ("HRRole", "Sales.SalesPerson", False, 0, []),
        ("SalesRole", "HumanResources.Employee", True, 0, []),
        ("SalesRole", "Sales.SalesPerson", True, 2, [4, 9]),
    ]


def test_role_read_check_samples_five_distinct_rows_per_object(spark, small_dir):
    conditions = {"Sales.SalesPerson": "person_type = 'SP'"}
    allowed_rows = security.role_read_test(spark, small_dir).filter("allowed").collect()
    assert allowed_rows
    for row in allowed_rows:
        condition = conditions.get(row.object_name, "job_title IS NOT NULL")
        ids = (
            database(small_dir)
            .execute(f"SELECT #1 FROM persons WHERE {condition}")
            .fetchall()
        )
        assert (
            len(set(row.sample_ids) & {person_id for (person_id,) in ids})
            == row.rows_returned
            == 5
        )
