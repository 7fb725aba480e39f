"""Resolve grants into effective permissions, each of which applies to one known table.

One row per user and permission would mean dozens of rows per user. To keep shuffles small, each
permission is assigned a `bit` in a 64-bit `word`, and each user has one bitmask (`mask`) per word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.operators.lookups import filter_by_kind
from tillkeeper.operators.skew import skew_aware_join

TABLE_PERMISSIONS = ("SELECT", "INSERT", "UPDATE", "DELETE")
GRANT_CLASSES = ("DATABASE", "SCHEMA", "OBJECT_OR_COLUMN")
PERMISSION_KEY = ("schema_name", "table_name", "permission_name")
TABLES_PER_WORD = 64 // len(TABLE_PERMISSIONS)
SELECT_BITS = sum(
    1 << bit_offset for bit_offset in range(0, 64, len(TABLE_PERMISSIONS))
)


def filter_by_type(principals: DataFrame, principal_type: str) -> DataFrame:
    """Return principals of the given type, 'USER' or 'ROLE'."""
    return principals.filter(F.col("principal_type") == principal_type)


def explode_memberships(principals: DataFrame) -> DataFrame:
    """Return (role_name, member_name, member_type) per distinct member_of entry, even non-roles."""
    return principals.select(
        F.explode(F.array_distinct("member_of")).alias("role_name"),
        F.col("principal_name").alias("member_name"),
        F.col("principal_type").alias("member_type"),
    )


def own_grants(principals: DataFrame) -> DataFrame:
    """Explode each principal's permissions to one row per direct grant, with a 1-based grant_no."""
    return principals.select("principal_name", F.posexplode("permissions")).select(
        "principal_name", (F.col("pos") + 1).alias("grant_no"), "col.*"
    )


def build_permission_index(lookups: DataFrame) -> DataFrame:
    """Return one row per table and permission, with its bitmask word and bit."""
    table_slot = F.pmod("table_id", F.lit(TABLES_PER_WORD))
    bit_offset = (table_slot * len(TABLE_PERMISSIONS) + F.col("pos")).cast("int")
    return (
        filter_by_kind(lookups, "table")
        .groupBy(
            F.col("scope_code").alias("schema_name"),
            F.col("lookup_name").alias("table_name"),
        )
        .agg(F.min("lookup_id").alias("table_id"))
        .select(
            "*",
            F.posexplode(F.lit(list(TABLE_PERMISSIONS))).alias(
                "pos", "permission_name"
            ),
        )
        .select(
            *PERMISSION_KEY,
            (F.col("table_id") - table_slot).alias("word"),
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset).alias(
                "bit"
            ),
        )
    )


def expand_grants(grants: DataFrame, lookups: DataFrame, *keep_cols: str) -> DataFrame:
    """Expand each grant to the `build_permission_index` rows it covers, retaining `keep_cols`.

    A grant is scoped to the database, a schema or a table. CONTROL implies all table permissions.
    """
    grant_lookup = (
        build_permission_index(lookups)
        .withColumn("class_desc", F.explode(F.lit(list(GRANT_CLASSES))))
        .withColumn("granted", F.explode(F.array("permission_name", F.lit("CONTROL"))))
        .select(*_scope_join_keys(), "granted", *PERMISSION_KEY, "word", "bit")
    )
    scoped_grants = grants.select(
        *keep_cols, *_scope_join_keys(), F.col("permission_name").alias("granted")
    )
    matched = skew_aware_join(
        scoped_grants, grant_lookup, scoped_grants.columns[len(keep_cols) :]
    )
    return matched.select(*keep_cols, *PERMISSION_KEY, "word", "bit")


def get_direct_permissions(principals: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per principal_name, grant_no and direct permission, with its word and bit."""
    return expand_grants(own_grants(principals), lookups, "principal_name", "grant_no")


def build_user_masks(
    principals: DataFrame, lookups: DataFrame, with_own: bool = True
) -> DataFrame:
    """Build (user_name, word, mask) from direct role memberships and, if `with_own`, user grants."""
    users = filter_by_type(principals, "USER")
    role_masks = (
        get_direct_permissions(filter_by_type(principals, "ROLE"), lookups)
        .groupBy(F.col("principal_name").alias("role_name"), "word")
        .agg(F.bit_or("bit").alias("mask"))
    )
    masks = skew_aware_join(explode_memberships(users), role_masks, "role_name").select(
        F.col("member_name").alias("user_name"), "word", "mask"
    )
    if with_own:
        masks = masks.union(
            get_direct_permissions(users, lookups).select(
                "principal_name", "word", "bit"
            )
        )
    return masks.groupBy("user_name", "word").agg(F.bit_or("mask").alias("mask"))


def mask_has_bit() -> Column:
    """True if the row's bit is set in its mask; false if either is null."""
    return F.coalesce(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.lit(False))


def with_allowed(
    attempts: DataFrame, user_col: str, masks: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add an `allowed` flag to each access attempt, using the `masks` from `build_user_masks`."""
    indexed = skew_aware_join(
        attempts, build_permission_index(lookups), PERMISSION_KEY, "left"
    )
    joined = skew_aware_join(
        indexed,
        masks.withColumnRenamed("user_name", user_col),
        [user_col, "word"],
        "left",
    )
    return joined.select(*attempts.columns, mask_has_bit().alias("allowed"))


def _scope_join_keys() -> list[Column]:
    """Return the join keys for a grant's scope, with '' for levels its class_desc does not use."""
    grant_class = F.col("class_desc")
    return [
        grant_class,
        F.when(grant_class != "DATABASE", F.col("schema_name"))
        .otherwise("")
        .alias("scope_schema"),
        F.when(grant_class == "OBJECT_OR_COLUMN", F.col("table_name"))
        .otherwise("")
        .alias("scope_table"),
    ]
