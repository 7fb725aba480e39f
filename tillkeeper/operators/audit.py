"""Audit rows, alerts and activity reports, all derived from the change feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.money import change_exceeds, zero_if_null, percentage
from tillkeeper.operators.changes import (
    action_type,
    is_column_assigned,
    filter_by_tables,
    is_update,
)
from tillkeeper.operators.sales import units_sold
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.schemas import CUSTOMERS, PRODUCTS, TRACKED_TABLES, TrackedTable

PRICE_ALERT_THRESHOLD = Decimal("0.10")
TRACKED_CUSTOMER_COLUMNS = ("person_id", "store_id", "territory_id", "account_number")

# Format strings for audit descriptions; %1$s is the record id and %2$s the user.
DESCRIPTION_TEMPLATES = {
    (CUSTOMERS, "INSERT"): "New customer added with CustomerID: %1$s",
    (CUSTOMERS, "UPDATE"): "Customer info updated for CustomerID: %1$s",
    (CUSTOMERS, "DELETE"): (
        "The record that was deleted by %2$s belong to customer with CustomerId: %1$s"
    ),
    (PRODUCTS, "INSERT"): "New product created. ProductID: %1$s",
    (PRODUCTS, "UPDATE"): "Product details updated. ProductID: %1$s",
    (PRODUCTS, "DELETE"): "Product deleted by %2$s. ProductID: %1$s",
}


def is_delete() -> Column:
    """True for a change that deletes its record."""
    return F.col("new_row").isNull()


def is_sensitive_update() -> Column:
    """True for an update that assigns an account's `person_id`."""
    return is_column_assigned("person_id")


def needs_price_alert(old_price: Column, new_price: Column) -> Column:
    """True if a positive price rose or fell by more than the relative `PRICE_ALERT_THRESHOLD`."""
    return change_exceeds(old_price, new_price, PRICE_ALERT_THRESHOLD)


def is_large_price_move() -> Column:
    """True for an update that assigns `list_price` and changes it beyond the alert threshold."""
    old_price = F.col("old_row.list_price")
    new_price = F.col("new_row.list_price")
    return is_column_assigned("list_price") & needs_price_alert(old_price, new_price)


@dataclass(frozen=True)
class AlertRule:
    """A rule that triggers an alert for each statement with a `table` change matching `applies`."""

    table: TrackedTable
    applies: Callable[[], Column]
    subject: str
    body: str


# Alert rules and their messages. A change matches at most one rule.
ALERT_RULES = (
    AlertRule(
        CUSTOMERS,
        is_delete,
        "CRITICAL: Customer Record Deleted",
        "A customer record has been removed from the system.",
    ),
    AlertRule(
        CUSTOMERS,
        is_sensitive_update,
        "SECURITY ALERT: Sensitive Customer Data Modified",
        "A critical update occurred: PersonID or AccountNumber was modified.",
    ),
    AlertRule(
        PRODUCTS,
        is_delete,
        "ALERT: Product Record Deleted",
        "A product has been removed from the inventory.",
    ),
    AlertRule(
        PRODUCTS,
        is_large_price_move,
        "PRICE ALERT: Significant Price Change",
        "A product price has been changed by more than 10%. Please review.",
    ),
)


def select_audited_changes(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the audit log columns for customer and product changes. Supports streaming input."""
    return filter_by_tables(feed, *TRACKED_TABLES).select(
        F.col("seq").alias("audit_id"),
        "table_name",
        action_type().alias("action_type"),
        "record_id",
        "action_user",
        F.col("action_ts").alias("action_date_time"),
        *extra_columns,
    )


def build_audit_rows(changes: DataFrame) -> DataFrame:
    """Deduplicate the output of `select_audited_changes` and format it as audit rows."""
    return format_audit_rows(changes.distinct())


def format_audit_rows(changes: DataFrame) -> DataFrame:
    """Format already deduplicated output of `select_audited_changes` as audit rows."""
    description = F.coalesce(
        *(
            F.when(
                (F.col("table_name") == table.feed_name)
                & (F.col("action_type") == action),
                F.format_string(template, "record_id", "action_user"),
            )
            for (table, action), template in DESCRIPTION_TEMPLATES.items()
        )
    )
    return changes.withColumns(
        {"record_id": F.col("record_id").cast("string"), "description": description}
    )


def get_recent_audit_rows(feed: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest audit rows, newest first, breaking ties by descending commit order."""
    changes = select_audited_changes(feed)
    # The max timestamps of `limit` hash buckets come from distinct changes, so their minimum is a
    # lower bound for the result. Filtering on it first reduces the deduplication shuffle.
    bucket_max_times = (
        changes.groupBy(F.pmod(F.xxhash64("audit_id"), F.lit(50 * limit)))
        .agg(F.max("action_date_time").alias("latest"))
        .orderBy(F.desc("latest"))
        .select(F.col("latest").cast("string"))
        .take(limit)
    )
    if bucket_max_times and len(bucket_max_times) == limit:
        cutoff_ts = F.lit(bucket_max_times[-1].latest).cast("timestamp_ntz")
        changes = changes.filter(F.col("action_date_time") >= cutoff_ts)
    return (
        build_audit_rows(changes)
        .orderBy(F.desc("action_date_time"), F.desc("audit_id"))
        .limit(limit)
    )


def get_latest_entries(audit_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest rows of a stored audit log, newest first.

    Ties are broken by `origin`, then by descending `source_no` and `audit_id`.
    """
    sort_order = (
        F.desc("action_date_time"),
        "origin",
        F.desc("source_no"),
        F.desc("audit_id"),
    )
    return audit_log.orderBy(*sort_order).limit(limit)


def with_recent_rank(audit_log: DataFrame, limit: int = 20) -> DataFrame:
    """Add `recent_rank`: the 1-based position in `get_latest_entries`, or null for other rows."""
    latest_ids = [
        row.audit_id for row in get_latest_entries(audit_log, limit).collect()
    ]
    rank = F.array_position(F.lit(latest_ids).cast("array<long>"), F.col("audit_id"))
    return audit_log.withColumn("recent_rank", F.nullif(rank, F.lit(0)).cast("int"))


def match_alert_rules(
    feed: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return (statement_id, rule, action_ts) for each matching change. Supports streaming input.

    `rule` is the index of the first matching rule; pass the same `rules` to `alerts`.
    """
    first_match = F.coalesce(
        *(
            F.when(
                (F.col("table_name") == rule.table.feed_name) & rule.applies(), index
            )
            for index, rule in enumerate(rules)
        )
    )
    return feed.select("statement_id", first_match.alias("rule"), "action_ts").dropna(
        subset="rule"
    )


def alerts(matches: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES) -> DataFrame:
    """Build one alert per statement and rule from the output of `match_alert_rules`.

    Each alert takes the timestamp of its earliest matching change.
    """
    rule_index = F.col("rule")
    return (
        matches.groupBy("statement_id", "rule")
        .agg(F.min("action_ts").alias("alert_ts"))
        .select(
            "statement_id",
            F.lit([r.table.feed_name for r in rules])[rule_index].alias("table_name"),
            F.lit([r.subject for r in rules])[rule_index].alias("subject"),
            F.lit([r.body for r in rules])[rule_index].alias("body"),
            "alert_ts",
        )
    )


def find_large_price_changes(feed: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return price changes that exceed the alert threshold, with each product's units sold."""
    price_changes = (
        filter_by_tables(feed, PRODUCTS)
        .filter(is_large_price_move())
        .select(
            "seq",
            "statement_id",
            F.col("record_id").alias("product_id"),
            "action_user",
            "action_ts",
            F.col("old_row.list_price").alias("old_price"),
            F.col("new_row.list_price").alias("new_price"),
        )
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return skew_aware_join(
        price_changes.distinct(),
        units_sold(order_lines),
        "product_id",
        "left",
        price_changes,
    ).select(
        *price_changes.columns,
        percentage(new_price - old_price, old_price).alias("change_pct"),
        zero_if_null("units_sold").alias("units_sold"),
    )


def classify_statements(feed: DataFrame) -> DataFrame:
    """Return row counts and the action type, inferred from row images, per statement and table."""
    statement_key = ["statement_id", "table_name"]
    statement_stats = (
        feed.select(
            "seq",
            *statement_key,
            "record_id",
            "action_ts",
            F.col("new_row").isNotNull().alias("has_new"),
            F.col("old_row").isNotNull().alias("has_old"),
        )
        .distinct()
        .groupBy(statement_key)
        .agg(
            F.count_if("has_new").alias("inserted_rows"),
            F.count_if("has_old").alias("deleted_rows"),
            F.count_distinct("record_id").alias("record_count"),
            F.min("action_ts").alias("action_ts"),
        )
    )
    # The collected set is bounded by the table's column count, regardless of statement size.
    assigned_columns = (
        feed.select(*statement_key, F.explode("updated_columns").alias("name"))
        .groupBy(statement_key)
        .agg(
            F.array_join(F.sort_array(F.collect_set("name")), ",").alias(
                "assigned_columns"
            )
        )
    )
    statement_type = (
        F.when(F.col("inserted_rows") == 0, "DELETE")
        .when(F.col("deleted_rows") == 0, "INSERT")
        .otherwise("UPDATE")
    )
    return statement_stats.join(assigned_columns, statement_key, "left").select(
        *statement_key,
        statement_type.alias("action_type"),
        *statement_stats.columns[len(statement_key) :],
        F.coalesce("assigned_columns", F.lit("")).alias("assigned_columns"),
    )


def get_customer_column_changes(feed: DataFrame) -> DataFrame:
    """Return one row per customer update and tracked column that was assigned or changed value."""
    column_diffs = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("old_row")[name].cast("string").alias("old_value"),
                F.col("new_row")[name].cast("string").alias("new_value"),
                is_column_assigned(name).alias("assigned"),
            )
            for name in TRACKED_CUSTOMER_COLUMNS
        )
    )
    return (
        filter_by_tables(feed, CUSTOMERS)
        .filter(is_update())
        .select("seq", "record_id", "action_user", "action_ts", F.inline(column_diffs))
        .select(
            "seq",
            "column_name",
            F.col("record_id").alias("customer_id"),
            "action_user",
            "action_ts",
            "old_value",
            "new_value",
            "assigned",
            (~F.equal_null("old_value", "new_value")).alias("changed"),
        )
        .filter(F.col("assigned") | F.col("changed"))
        .distinct()
    )


def summarize_activity_by_user(feed: DataFrame) -> DataFrame:
    """Aggregate change counts by day, login and table."""
    group_keys = ["action_date", "action_user", "table_name"]
    changes = feed.select(
        "seq",
        F.col("action_ts").cast("date").alias("action_date"),
        "action_user",
        "table_name",
        "statement_id",
        "record_id",
        action_type().alias("action_type"),
    ).distinct()
    record_stats = changes.groupBy(group_keys).agg(
        F.count_if(F.col("action_type") == "INSERT").alias("inserts"),
        F.count_if(F.col("action_type") == "UPDATE").alias("updates"),
        F.count_if(F.col("action_type") == "DELETE").alias("deletes"),
        F.count_distinct("record_id").alias("records"),
    )
    statement_stats = (
        changes.groupBy(*group_keys, "statement_id")
        .count()
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("statements"), F.max("count").alias("largest_statement")
        )
    )
    return record_stats.join(statement_stats, group_keys).select(
        *group_keys,
        "inserts",
        "updates",
        "deletes",
        "statements",
        "records",
        "largest_statement",
    )
