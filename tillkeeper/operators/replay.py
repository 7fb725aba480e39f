"""Change data capture (CDC) operators: replay the change feed, diff snapshots and query history."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import moment
from tillkeeper.operators.changes import filter_by_tables, row_image
from tillkeeper.operators.ordered import (
    lead_row,
    lag_row,
    with_window_measures,
    sum_before,
)
from tillkeeper.operators.rows import union_all
from tillkeeper.sources.schemas import CUSTOMERS, IMAGE_FIELDS, PRODUCTS, TrackedTable


def get_watermarks_before(
    feed: DataFrame, cutoffs: Sequence[datetime | None]
) -> list[int | None]:
    """Return the highest seq before each cutoff time, or None where no change precedes it.

    A cutoff of None means the end of the feed.
    """
    conditions = (
        F.lit(True) if ts is None else F.col("action_ts") < moment(ts) for ts in cutoffs
    )
    return list(
        feed.agg(*(F.max(F.when(cond, F.col("seq"))) for cond in conditions)).first()
    )


def filter_up_to_watermark(feed: DataFrame, watermark: int | None) -> DataFrame:
    """Return changes with seq <= `watermark`, or no rows if the watermark is None."""
    return feed.filter(F.col("seq") <= F.lit(watermark))


def filter_after_watermark(feed: DataFrame, watermark: int | None) -> DataFrame:
    """Return changes with seq > `watermark`, or all rows if the watermark is None."""
    return feed if watermark is None else feed.filter(F.col("seq") > watermark)


def filter_up_to_time(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return changes committed before the first change with action_ts >= `cutoff`.

    Timestamps do not always follow commit order, so filter on seq to get a consistent snapshot.
    """
    stop_seq = (
        feed.filter(F.col("action_ts") >= moment(cutoff)).agg(F.min("seq")).first()[0]
    )
    return feed if stop_seq is None else feed.filter(F.col("seq") < stop_seq)


def get_net_changes(feed: DataFrame, table: TrackedTable) -> DataFrame:
    """Return the latest change per record, with the table's columns, is_removed and last_seq."""
    return (
        filter_by_tables(feed, table)
        .groupBy(F.col("record_id").alias(table.key))
        .agg(
            F.max_by(_project_image("new_row", table), "seq").alias("row"),
            F.max("seq").alias("last_seq"),
        )
        .select(
            table.key, "row.*", F.col("row").isNull().alias("is_removed"), "last_seq"
        )
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert `changes` (one row per key) into `snapshot` and delete records flagged is_removed.

    Columns present only in `changes` are kept and are null for unchanged rows.
    """
    unchanged = snapshot.join(changes.select(key), key, "left_anti")
    return union_all(
        [unchanged, changes.filter(~F.col("is_removed")).drop("is_removed")]
    )


def replay(snapshot: DataFrame, feed: DataFrame, table: TrackedTable) -> DataFrame:
    """Apply all changes in `feed` to `snapshot`, adding each row's latest seq as last_seq."""
    return apply_changes(snapshot, get_net_changes(feed, table), table.key)


def rewind(snapshot: DataFrame, feed: DataFrame, table: TrackedTable) -> DataFrame:
    """Roll back the changes in `feed`, all of which must already be applied to `snapshot`."""
    reversed_feed = feed.withColumns(
        {"seq": F.bitwise_not("seq"), "new_row": F.col("old_row")}
    )
    return replay(snapshot, reversed_feed, table).drop("last_seq")


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return rows that differ between snapshots, with change_kind 'added', 'changed' or 'removed'.

    Other columns hold the new values. The comparison is null-safe and uses values, not hashes.
    """
    values = F.struct(*(column for column in before.columns if column != key))
    before_df = before.select(key, values.alias("before"))
    after_df = after.select(key, values.alias("after"))
    return _classify_differences(before_df.join(after_df, key, "full"), key)


def compute_net_diff(
    snapshot: DataFrame, feed: DataFrame, table: TrackedTable
) -> DataFrame:
    """Return the `diff_snapshots` result of replaying `feed`, comparing only keys in the feed."""
    values = F.struct(*table.columns)
    feed_keys = (
        filter_by_tables(feed, table)
        .select(F.col("record_id").alias(table.key))
        .distinct()
    )
    before_df = snapshot.join(feed_keys, table.key, "left_semi").select(
        table.key, values.alias("before")
    )
    after_image = F.when(~F.col("is_removed"), values).alias("after")
    after_df = get_net_changes(feed, table).select(table.key, after_image)
    return _classify_differences(after_df.join(before_df, table.key, "left"), table.key)


def apply_diff(snapshot: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply a `diff_snapshots` result to the earlier snapshot to rebuild the later one."""
    changes = diff.withColumn("is_removed", F.col("change_kind") == "removed")
    return apply_changes(snapshot, changes.drop("change_kind"), key)


def union_records(
    snapshots: Mapping[TrackedTable, DataFrame],
    lead: Sequence[str] = (),
    trail: Sequence[str] = (),
) -> DataFrame:
    """Union customers and products into one schema: table_name, record_id and the image fields."""
    return union_all(
        df.withColumn("image", row_image(table)).select(
            F.lit(table.feed_name).alias("table_name"),
            F.col(table.key).alias("record_id"),
            *lead,
            "image.*",
            *trail,
        )
        for table, df in snapshots.items()
    )


def find_log_gaps(
    snapshots: Mapping[TrackedTable, DataFrame], feed: DataFrame
) -> DataFrame:
    """Find changes whose old_row differs from the previous new_row (or the snapshot, if first).

    Each mismatch indicates a missing change, whose type is given in `problem`.
    """
    record_keys = ["table_name", "record_id"]
    images = [
        _mask_image(image, list(snapshots)).alias(image)
        for image in ("old_row", "new_row")
    ]
    changes = filter_by_tables(feed, *snapshots).select("seq", *record_keys, *images)
    lagged = with_window_measures(
        changes.distinct(), record_keys, ["seq"], before=lag_row("seq", "new_row")
    )
    baseline = union_records(snapshots).select(
        *record_keys, F.struct(*IMAGE_FIELDS).alias("expected")
    )
    is_first = F.col("before").isNull()
    gap_type = (
        F.when(F.col("expected").isNull(), "missing_insert")
        .when(F.col("old_row").isNull(), "missing_delete")
        .otherwise("missing_update")
    )
    return (
        lagged.filter(is_first)
        .join(baseline, record_keys, "left")
        .unionByName(
            lagged.filter(~is_first).withColumn("expected", F.col("before.new_row"))
        )
        .filter(~F.equal_null("old_row", "expected"))
        .select(
            "seq",
            *record_keys,
            F.col("before.seq").alias("previous_seq"),
            gap_type.alias("problem"),
        )
    )


def price_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per product and interval of constant list price.

    The version from the snapshot has a null start, and the current version has a null end.
    """
    changes = filter_by_tables(feed, PRODUCTS).select(
        F.col("record_id").alias("product_id"), "new_row.list_price", "seq", "action_ts"
    )
    prices = union_all(
        [products.select("product_id", "list_price"), changes.distinct()]
    )
    price_changes = (
        with_window_measures(
            prices, ["product_id"], ["seq"], before=lag_row("list_price")
        )
        .filter(~F.equal_null("list_price", "before.list_price"))
        .drop("before")
    )
    has_price = F.col("list_price").isNotNull()
    versions = with_window_measures(
        price_changes,
        ["product_id"],
        ["seq"],
        earlier=sum_before(has_price.cast("long")),
        end=lead_row("seq", "action_ts"),
    )
    return versions.filter(has_price).select(
        "product_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "list_price",
        F.col("seq").alias("from_seq"),
        F.col("end.seq").alias("to_seq"),
        F.col("action_ts").alias("valid_from"),
        F.col("end.action_ts").alias("valid_to"),
    )


def find_deleted_customers_with_orders(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the last row image of each currently deleted customer still referenced by orders."""
    deletion = F.when(
        F.col("new_row").isNull() & F.col("old_row").isNotNull(),
        F.struct(
            *(f"old_row.{column}" for column in CUSTOMERS.columns),
            F.col("action_user").alias("deleted_by"),
            F.col("action_ts").alias("deleted_at"),
        ),
    )
    return (
        filter_by_tables(feed, CUSTOMERS)
        .groupBy(F.col("record_id").alias("customer_id"))
        .agg(F.max_by(deletion, "seq").alias("deletion"))
        .filter(F.col("deletion").isNotNull())
        .join(
            orders.groupBy("customer_id").agg(F.count("*").alias("order_count")),
            "customer_id",
        )
        .select("customer_id", "deletion.*", "order_count")
    )


def _classify_differences(joined: DataFrame, key: str) -> DataFrame:
    change_kind = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .otherwise("changed")
    )
    is_changed = ~F.equal_null("before", "after")
    return joined.filter(is_changed).select(
        key, change_kind.alias("change_kind"), "after.*"
    )


def _project_image(image_col: str, table: TrackedTable) -> Column:
    """Project a row image to the table's columns. A null image stays null."""
    fields = (f"{image_col}.{column}" for column in table.columns)
    return F.when(F.col(image_col).isNotNull(), F.struct(*fields))


def _mask_image(image_col: str, tables: Sequence[TrackedTable]) -> Column:
    """Null out the row image fields that do not belong to the change's source table."""
    fields = []
    for name in IMAGE_FIELDS:
        table_names = [table.feed_name for table in tables if name in table.columns]
        fields.append(
            F.when(F.col("table_name").isin(table_names), F.col(image_col)[name]).alias(
                name
            )
        )
    return F.when(F.col(image_col).isNotNull(), F.struct(*fields))
