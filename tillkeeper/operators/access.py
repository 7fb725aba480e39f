"""Reports on permissions and unauthorized access. These operators do not enforce access control.

A permission (a *right* in column names) applies to one table. Access is denied by default; there
are no explicit denies. Unless noted, users hold their own grants and those of their direct roles.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null
from tillkeeper.operators.changes import action_type, filter_by_tables
from tillkeeper.operators.graphs import shortest_paths, shortest_paths_to
from tillkeeper.operators.rights import (
    GRANT_CLASSES,
    PERMISSION_KEY,
    SELECT_BITS,
    TABLE_PERMISSIONS,
    expand_grants,
    get_direct_permissions,
    explode_memberships,
    mask_has_bit,
    build_permission_index,
    filter_by_type,
    own_grants,
    build_user_masks,
    with_allowed,
)
from tillkeeper.operators.rows import create_small_df, union_all
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.schemas import TRACKED_TABLES

MAIN_ROLES = ("SalesRole", "HRRole", "DBA_Role")

# Expected grants for each main role, as (role, schema, table, permissions). A grant with no table
# covers the schema; one with neither schema nor table covers the whole database.
STANDARD_GRANTS = (
    ("SalesRole", "Sales", None, TABLE_PERMISSIONS),
    ("SalesRole", "Person", None, ("SELECT",)),
    ("SalesRole", "Production", None, ("SELECT",)),
    ("HRRole", "HumanResources", None, ("SELECT",)),
    ("HRRole", "Person", "Person", ("SELECT",)),
    ("HRRole", "Person", "EmailAddress", ("SELECT",)),
    ("DBA_Role", None, None, ("CONTROL",)),
)


def role_members(principals: DataFrame, roles: Sequence[str] = MAIN_ROLES) -> DataFrame:
    """Return the users and roles that are direct members of the given roles."""
    return (
        explode_memberships(principals)
        .filter(F.col("role_name").isin(*roles))
        .join(
            F.broadcast(_get_roles_by_name(principals, roles).select("role_name")),
            "role_name",
        )
        .orderBy("role_name", "member_name")
    )


def role_permissions(
    principals: DataFrame, roles: Sequence[str] = MAIN_ROLES
) -> DataFrame:
    """Return one row per grant to `roles`. The object is omitted, so duplicates are expected."""
    return (
        _get_roles_by_name(principals, roles)
        .select("role_name", F.inline("permissions"))
        .select("class_desc", "permission_name", "state_desc", "role_name")
    )


def resolve_effective_permissions(
    principals: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per user and effective permission."""
    candidates = skew_aware_join(
        build_user_masks(principals, lookups), build_permission_index(lookups), "word"
    )
    return candidates.filter(mask_has_bit()).select("user_name", *PERMISSION_KEY)


def detect_policy_drift(principals: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each main role's actual and expected permissions, with status and member count."""
    expected = expand_grants(
        _build_standard_grants(principals.sparkSession), lookups, "role_name"
    )
    actual = _get_role_permissions(principals, lookups).filter(
        F.col("role_name").isin(*MAIN_ROLES)
    )
    member_counts = role_members(principals).groupBy("role_name").count()
    status = (
        F.when(F.bool_and("meant"), "missing")
        .when(F.bool_or("meant"), "standard")
        .otherwise("extra")
    )
    return (
        expected.select("role_name", *PERMISSION_KEY, F.lit(True).alias("meant"))
        .unionByName(actual.withColumn("meant", F.lit(False)))
        .groupBy("role_name", *PERMISSION_KEY)
        .agg(status.alias("status"))
        .join(member_counts, "role_name", "left")
        .select(
            "role_name",
            *PERMISSION_KEY,
            "status",
            zero_if_null("count").alias("members"),
        )
    )


def find_redundant_grants(principals: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find table grants that can all be revoked without changing any effective permissions.

    The reason is 'no_such_table', or 'held_through_role' if the user's roles fully cover the grant.
    """
    grant_key = ["principal_name", "grant_no"]
    inherited_masks = build_user_masks(principals, lookups, with_own=False).toDF(
        "principal_name", "word", "mask"
    )
    grant_status = (
        get_direct_permissions(principals, lookups)
        .join(inherited_masks, ["principal_name", "word"], "left")
        .groupBy(grant_key)
        .agg(F.bool_or(~mask_has_bit()).alias("needed"))
    )
    reason = F.when(F.col("needed").isNull(), "no_such_table").when(
        ~F.col("needed"), "held_through_role"
    )
    return (
        own_grants(principals)
        .filter(F.col("permission_name").isin("CONTROL", *TABLE_PERMISSIONS))
        .join(grant_status, grant_key, "left")
        .select(
            *grant_key,
            "class_desc",
            *PERMISSION_KEY,
            "state_desc",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def extract_table_accesses(query_log: DataFrame) -> DataFrame:
    """Return one row per query and table access, numbered from 1. Supports streaming input."""
    query_columns = ["login_name", "start_time"]
    return query_log.select(
        "query_id", *query_columns, F.posexplode("accesses")
    ).select(
        "query_id",
        (F.col("pos") + 1).alias("access_no"),
        *query_columns,
        *(f"col.{c}" for c in PERMISSION_KEY),
    )


def check_accesses(
    accesses: DataFrame, masks: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Deduplicate table accesses and add an `allowed` flag based on the permission bitmasks.

    `accesses` comes from `extract_table_accesses` and `masks` from `build_user_masks`.
    """
    return with_allowed(accesses, "login_name", masks, lookups).distinct()


def find_unauthorized_changes(
    feed: DataFrame, principals: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Summarize changes made without the required permission, by login, table and action type."""
    group_keys = ["action_user", "table_name", "action_type"]
    change_stats = (
        filter_by_tables(feed, *TRACKED_TABLES)
        .withColumn("action_type", action_type())
        .select("seq", *group_keys, "statement_id", "action_ts")
        .distinct()
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct("statement_id").alias("statement_count"),
            F.min("action_ts").alias("first_ts"),
            F.max("action_ts").alias("last_ts"),
        )
    )
    is_tracked = F.concat("scope_code", F.lit("."), "lookup_name").isin(
        [table.feed_name for table in TRACKED_TABLES]
    )
    permissions = resolve_effective_permissions(
        principals, lookups.filter(is_tracked)
    ).select(
        "user_name",
        F.concat("schema_name", F.lit("."), "table_name"),
        "permission_name",
    )
    return change_stats.join(permissions.toDF(*group_keys), group_keys, "left_anti")


def summarize_permission_usage(
    principals: DataFrame, lookups: DataFrame, query_log: DataFrame
) -> DataFrame:
    """Count each user's used and unused permissions according to the query log."""
    mask_key = ["user_name", "word"]
    usage = (
        skew_aware_join(
            extract_table_accesses(query_log),
            build_permission_index(lookups),
            PERMISSION_KEY,
        )
        .groupBy(F.col("login_name").alias("user_name"), "word", "bit")
        .agg(F.max("start_time").alias("last_used"))
    )
    granted_mask = F.col("mask")
    used_mask = zero_if_null("used").bitwiseAND(F.col("mask"))
    unused_mask = granted_mask.bitwiseXOR(used_mask)
    usage_stats = (
        build_user_masks(principals, lookups)
        .join(usage, mask_key, "left")
        .groupBy(*mask_key, "mask")
        .agg(
            F.bit_or("bit").alias("used"),
            F.max(F.when(mask_has_bit(), F.col("last_used"))).alias("last_used"),
        )
        .groupBy("user_name")
        .agg(
            F.sum(F.bit_count(granted_mask)).alias("rights_held"),
            F.sum(F.bit_count(used_mask)).alias("rights_used"),
            F.sum(F.bit_count(unused_mask)).alias("rights_unused"),
            F.sum(F.bit_count(unused_mask.bitwiseAND(~SELECT_BITS))).alias(
                "unused_write_rights"
            ),
            F.max("last_used").alias("last_used"),
        )
    )
    users = filter_by_type(principals, "USER").select(
        F.col("principal_name").alias("user_name")
    )
    return users.join(usage_stats, "user_name", "left").fillna(0)


def check_role_read_access(
    principals: DataFrame,
    lookups: DataFrame,
    objects: Mapping[str, DataFrame],
    roles: Sequence[str] = MAIN_ROLES,
    sample_size: int = 5,
) -> DataFrame:
    """Simulate reading sample ids from each object as each role, using only its direct grants.

    `objects` maps 'schema.table' to a DataFrame whose first column is its id.
    """
    samples = union_all(
        df.limit(sample_size).agg(
            F.lit(name).alias("object_name"), F.collect_list(df.columns[0]).alias("ids")
        )
        for name, df in objects.items()
    )
    select_permissions = (
        _get_role_permissions(principals, lookups)
        .filter(
            F.col("role_name").isin(*roles) & (F.col("permission_name") == "SELECT")
        )
        .withColumn("object_name", F.concat("schema_name", F.lit("."), "table_name"))
    )
    is_allowed = F.col("permission_name").isNotNull()
    visible_ids = F.filter("ids", lambda _: is_allowed)
    return (
        _get_roles_by_name(principals, roles)
        .select("role_name", F.explode(F.lit(list(objects))).alias("object_name"))
        .join(select_permissions, ["role_name", "object_name"], "left")
        .join(samples, "object_name")
        .select(
            "role_name",
            "object_name",
            is_allowed.alias("allowed"),
            F.size(visible_ids).alias("rows_returned"),
            visible_ids.alias("sample_ids"),
        )
    )


def compute_membership_closure(principals: DataFrame) -> DataFrame:
    """Compute the transitive closure of role membership, with the minimum depth of each pair."""
    return (
        skew_aware_join(
            explode_memberships(principals),
            _get_ancestor_roles(principals),
            "role_name",
        )
        .filter(F.col("member_name") != F.col("outer_role"))
        .groupBy("member_name", F.col("outer_role").alias("role_name"), "member_type")
        .agg((F.min("depth") + 1).alias("depth"))
    )


def find_inherited_permissions(principals: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find permissions a user holds only through nested roles, with the nearest granting role."""
    # Resolve the nearest granting role per role first, so the join yields each user permission
    # once per direct role rather than once per ancestor role.
    role_grants = _get_role_permissions(principals, lookups).withColumnRenamed(
        "role_name", "outer_role"
    )
    granting_role = F.struct(
        (F.col("depth") + 1).alias("depth"), F.col("outer_role").alias("via_role")
    )
    nearest_grants = (
        skew_aware_join(
            _get_ancestor_roles(principals, role_grants), role_grants, "outer_role"
        )
        .groupBy("role_name", *PERMISSION_KEY)
        .agg(F.min(granting_role).alias("giver"))
    )
    users = filter_by_type(principals, "USER")
    direct_permissions = get_direct_permissions(users, lookups).select(
        F.col("principal_name").alias("member_name"),
        *PERMISSION_KEY,
        F.lit(True).alias("is_own"),
    )
    return (
        union_all(
            [
                skew_aware_join(
                    explode_memberships(users), nearest_grants, "role_name"
                ),
                direct_permissions,
            ]
        )
        .groupBy(F.col("member_name").alias("user_name"), *PERMISSION_KEY)
        .agg(F.min("giver").alias("giver"), F.count("is_own").alias("own_grants"))
        .filter((F.col("giver.depth") >= 2) & (F.col("own_grants") == 0))
        .select("user_name", *PERMISSION_KEY, "giver.*")
    )


def _get_roles(principals: DataFrame) -> DataFrame:
    return filter_by_type(principals, "ROLE").withColumnRenamed(
        "principal_name", "role_name"
    )


def _get_roles_by_name(principals: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return the matching roles, at most one row per name in `roles`."""
    return _get_roles(principals).filter(F.col("role_name").isin(*roles))


def _build_standard_grants(spark: SparkSession) -> DataFrame:
    columns = ("role_name", "class_desc", *PERMISSION_KEY)
    grants = (
        (role, GRANT_CLASSES[bool(schema) + bool(table)], schema, table, permission)
        for role, schema, table, permissions in STANDARD_GRANTS
        for permission in permissions
    )
    rows = (dict(zip(columns, grant, strict=True)) for grant in grants)
    return create_small_df(
        spark, rows, ", ".join(f"{column} string" for column in columns)
    )


def _get_role_permissions(principals: DataFrame, lookups: DataFrame) -> DataFrame:
    permissions = get_direct_permissions(filter_by_type(principals, "ROLE"), lookups)
    return permissions.select(
        F.col("principal_name").alias("role_name"), *PERMISSION_KEY
    ).distinct()


def _get_ancestor_roles(
    principals: DataFrame, target_roles: DataFrame | None = None
) -> DataFrame:
    """Return (role_name, outer_role, depth) for each role's ancestors, plus itself at depth 0.

    Users are never intermediate nodes, so only the much smaller role graph is traversed. If
    `target_roles` is given, only paths ending at one of its `outer_role` values are searched.
    """
    role_names = _get_roles(principals).select("role_name")
    memberships = skew_aware_join(
        explode_memberships(filter_by_type(principals, "ROLE")), role_names, "role_name"
    )
    edges = memberships.select("member_name", "role_name").toDF("node", "target")
    if target_roles is None:
        paths = shortest_paths(edges)
    else:
        paths = shortest_paths_to(
            edges, target_roles.select("outer_role").toDF("target").distinct()
        )
    self_paths = role_names.withColumns(
        {"outer_role": F.col("role_name"), "depth": F.lit(0)}
    )
    return self_paths.unionByName(paths.toDF("role_name", "outer_role", "depth"))
