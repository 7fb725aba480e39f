"""Reports on roles, grants and permission usage."""

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.operators import access
from tillkeeper.operators.rights import build_user_masks
from tillkeeper.operators.salespeople import is_employee, is_salesperson
from tillkeeper.sources.tables import read_table, read_tables


def role_members(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = access.MAIN_ROLES
) -> DataFrame:
    """Return the direct members of the given roles."""
    return access.role_members(read_table(spark, data_dir, "db_principals"), roles)


def role_permissions(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = access.MAIN_ROLES
) -> DataFrame:
    """Return the class, permission and state of every grant to the given roles."""
    return access.role_permissions(read_table(spark, data_dir, "db_principals"), roles)


def get_effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's table permissions from direct grants and direct role memberships."""
    return access.resolve_effective_permissions(
        *read_tables(spark, data_dir, "db_principals", "lookups")
    )


def check_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each logged table access as allowed or denied based on the login's grants."""
    accesses = access.extract_table_accesses(
        read_table(spark, data_dir, "query_log")
    ).drop("start_time")
    principals, lookups = read_tables(spark, data_dir, "db_principals", "lookups")
    return access.check_accesses(
        accesses, build_user_masks(principals, lookups), lookups
    )


def role_read_test(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = access.MAIN_ROLES
) -> DataFrame:
    """Check each role's read access by trying to read five salespeople and five employees."""
    principals, lookups, persons = read_tables(
        spark, data_dir, "db_principals", "lookups", "persons"
    )
    tables = {
        "Sales.SalesPerson": persons.filter(is_salesperson()),
        "HumanResources.Employee": persons.filter(is_employee()),
    }
    return access.check_role_read_access(principals, lookups, tables, roles)


def unauthorized_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row changes made by logins without the required permission."""
    tables = read_tables(spark, data_dir, "change_feed", "db_principals", "lookups")
    return access.find_unauthorized_changes(*tables)


def count_unused_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's unused table permissions, which are candidates for revocation."""
    tables = read_tables(spark, data_dir, "db_principals", "lookups", "query_log")
    return access.summarize_permission_usage(*tables)


def get_role_membership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive role memberships of every user and role."""
    return access.compute_membership_closure(
        read_table(spark, data_dir, "db_principals")
    )


def get_inherited_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table permissions that users inherit only through nested roles."""
    return access.find_inherited_permissions(
        *read_tables(spark, data_dir, "db_principals", "lookups")
    )


def detect_role_policy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the main roles' permissions as standard, missing or extra against the policy."""
    return access.detect_policy_drift(
        *read_tables(spark, data_dir, "db_principals", "lookups")
    )


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants that match no known table or are already covered by the user's roles."""
    return access.find_redundant_grants(
        *read_tables(spark, data_dir, "db_principals", "lookups")
    )
