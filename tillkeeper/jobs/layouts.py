"""Build and maintain layouts: sorted table projections that act as covering indexes.

A layout is a store table range-partitioned into segments by its sort key, so filters on that key
skip most files. A segment *overlaps* if its min key is below an earlier segment's max key. Rows and
key ranges stay in Spark. Only the labels of rewritten segments are collected, for the manifest.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.functions.money import sum_money, zero_if_null
from tillkeeper.operators.ordered import (
    lead_row,
    max_before,
    lag_row,
    with_window_measures,
    sum_before,
)
from tillkeeper.operators.replay import get_net_changes
from tillkeeper.operators.rows import union_all
from tillkeeper.operators.sales import LOWER_NAME, ORDER_DAY
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.operators.storage import REBUILD_FROM_PCT, REORGANIZE_ABOVE_PCT
from tillkeeper.sources.schemas import TrackedTable
from tillkeeper.sources.scratch import materialize, scratch_scope
from tillkeeper.sources.store import SEGMENT_COLUMN, Store, TableWrite, append, replace

TIMES_BUILT = "times_built"
LABELS_PER_VERSION = 10**9
# Small pages let a filter on the sort key skip rows within a file, too.
PARQUET_OPTIONS = {"parquet.page.row.count.limit": 256}

_KEY_RANGE_ORDER = ["lowest", "highest", SEGMENT_COLUMN]


@dataclass(frozen=True)
class Layout:
    """A projection of `table` onto its `row_id`, `keys` and `extra` columns, sorted by `keys`."""

    name: str
    table: str
    row_id: str
    keys: tuple[str, ...]
    extra: tuple[str, ...] = ()

    def project(self, df: DataFrame) -> DataFrame:
        """Project source rows onto the layout's schema."""
        projected_df = df.select(*dict.fromkeys([self.row_id, *self.keys, *self.extra]))
        if "order_date" in self.keys:
            return projected_df.withColumn(ORDER_DAY, F.col("order_date").cast("date"))
        if "product_name" in self.keys:
            return projected_df.withColumn(LOWER_NAME, F.lower("product_name"))
        return projected_df


# Layouts used by the four tuned reports.
ORDERS_BY_DATE = Layout(
    "IX_SalesOrderHeader_OrderDate_TotalDue",
    "order_headers",
    "sales_order_id",
    keys=("order_date",),
    extra=("customer_id", "total_due"),
)
ORDERS_BY_SALESPERSON = Layout(
    "IX_SalesOrderHeader_SalesPersonID_OrderDate",
    "order_headers",
    "sales_order_id",
    keys=("sales_person_id", "order_date"),
    extra=("total_due",),
)
ORDERS_BY_CUSTOMER = Layout(
    "IX_SalesOrderHeader_CustomerID",
    "order_headers",
    "sales_order_id",
    keys=("customer_id",),
    extra=("order_date", "total_due"),
)
PRODUCTS_BY_NAME = Layout(
    "IX_Product_Name_ListPrice",
    "products",
    "product_id",
    keys=("product_name", "list_price"),
    extra=("standard_cost", "product_subcategory_id"),
)
COVERING_LAYOUTS = (
    ORDERS_BY_DATE,
    ORDERS_BY_SALESPERSON,
    ORDERS_BY_CUSTOMER,
    PRODUCTS_BY_NAME,
)


@dataclass(frozen=True)
class Fragmentation:
    """Total and overlapping segment counts for a layout."""

    segments: int
    overlapping: int

    @property
    def percent(self) -> Decimal:
        """The percentage of overlapping segments, rounded to two decimal places."""
        unrounded = Decimal(100 * self.overlapping) / max(self.segments, 1)
        return unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)

    @property
    def action(self) -> str:
        """'REBUILD', 'REORGANIZE' or 'NONE', based on the unrounded percentage."""
        if 100 * self.overlapping <= REORGANIZE_ABOVE_PCT * self.segments:
            return "NONE"
        if 100 * self.overlapping < REBUILD_FROM_PCT * self.segments:
            return "REORGANIZE"
        return "REBUILD"


def build_missing_layouts(
    store: Store,
    tables: Mapping[str, DataFrame],
    layouts: Sequence[Layout] = COVERING_LAYOUTS,
) -> None:
    """Build the layouts missing from the store, including any that were only partially written."""
    missing = [layout for layout in layouts if layout.name not in store]
    if missing:
        build_counts = store.notes.get(TIMES_BUILT, {})
        store.publish(
            *(_rebuild_write(store, m, m.project(tables[m.table])) for m in missing),
            notes={
                TIMES_BUILT: build_counts
                | {m.name: build_counts.get(m.name, 0) + 1 for m in missing}
            },
        )


def append_new_rows(store: Store, layout: Layout, df: DataFrame) -> DataFrame:
    """Append the source rows that are not yet in the layout, and return them.

    They are written as new sorted segments. `compact` merges any that overlap existing segments.
    """
    new_df = layout.project(df).join(
        store.read(layout.name), layout.row_id, "left_anti"
    )
    append_write = append(
        layout.name, _sort_into_segments(store, layout, new_df), **PARQUET_OPTIONS
    )
    return store.publish(append_write)[layout.name]


@scratch_scope()
def measure(store: Store, layout: Layout) -> Fragmentation:
    """Measure the layout's fragmentation by counting overlapping segments."""
    return _measure_fragmentation(_find_overlaps(store, layout))


@scratch_scope()
def compact(store: Store, layout: Layout) -> Fragmentation:
    """Rebuild or reorganize the layout if needed, and return its fragmentation before compaction.

    Rebuilding re-sorts all rows. Reorganizing sorts each run of overlapping segments and leaves
    the others in place. Readers see the old segments until the new ones are complete.
    """
    ranges = _find_overlaps(store, layout)
    fragmentation = _measure_fragmentation(ranges)
    if fragmentation.action == "REBUILD":
        store.publish(_rebuild_write(store, layout, store.read(layout.name)))
    elif fragmentation.action == "REORGANIZE":
        runs, labels = _group_segment_runs(
            ranges, F.col("is_tangled"), starts_run=~F.col("overlaps")
        )
        store.publish(
            _rewrite(
                store, layout, _read_with_segment(store, layout, labels), runs, labels
            )
        )
    return fragmentation


@scratch_scope()
def merge_changes(
    store: Store, layout: Layout, feed: DataFrame, table: TrackedTable
) -> None:
    """Apply a batch of the change feed to a layout of `table`, keeping it sorted.

    Only segments that contain a stale row or receive a new one are rewritten. A side table tracks
    the latest seq of each changed record, so late-arriving and duplicate changes are safe.
    """
    key = layout.row_id
    versions_table = f"{layout.name}_versions"
    changes = materialize(get_net_changes(feed, table))
    if versions_table in store:
        merged_seqs = store.read(versions_table).join(
            changes.select(key), key, "left_semi"
        )
        merged_seqs = merged_seqs.groupBy(key).agg(
            F.max("last_seq").alias("merged_seq")
        )
        is_newer = F.coalesce(F.col("last_seq") > F.col("merged_seq"), F.lit(True))
        changes = materialize(changes.join(merged_seqs, key, "left").filter(is_newer))
    if changes.isEmpty():
        return

    upserts_df = layout.project(changes.filter(~F.col("is_removed")))
    changed_keys = changes.select(key, F.lit(True).alias("is_touched"))
    flagged_df = _read_with_file_metadata(store, layout).join(changed_keys, key, "left")
    ranges = materialize(_key_ranges(flagged_df, layout, "is_touched"))
    if ranges.isEmpty():
        rewrite = _rebuild_write(store, layout, upserts_df)
    else:
        assigned_df = materialize(_assign_segments(upserts_df, layout, ranges))
        target_segments = assigned_df.select(
            SEGMENT_COLUMN, F.lit(True).alias("gains")
        ).distinct()
        needs_rewrite = F.coalesce("is_touched", "gains", F.lit(False))
        runs, labels = _group_segment_runs(
            ranges.join(target_segments, SEGMENT_COLUMN, "left"),
            needs_rewrite,
            ~needs_rewrite,
        )
        unchanged_df = _read_with_segment(store, layout, labels).join(
            changed_keys, key, "left_anti"
        )
        rewrite = _rewrite(
            store, layout, unchanged_df.unionByName(assigned_df), runs, labels
        )
    store.publish(rewrite, append(versions_table, changes.select(key, "last_seq")))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a filtered read and return the number of rows scanned after Parquet data skipping."""
    execution = df.select(F.lit(1))._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def inspect_layout(store: Store, layout: Layout, amount_col: str) -> DataFrame:
    """Summarize a stored layout: its size, the sum of `amount_col` and its out-of-order rows."""
    key = F.col("key")
    df = _read_with_file_metadata(store, layout).withColumn(
        "key", F.struct(*layout.keys)
    )
    is_out_of_order = key < F.lag(key).over(
        Window.partitionBy("file").orderBy("position")
    )
    file_stats = (
        df.withColumn("descends", is_out_of_order)
        .groupBy("file")
        .agg(
            F.count_if("descends").alias("inside"),
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
            F.min_by(key, "position").alias("first"),
            F.max_by(key, "position").alias("last"),
        )
    )
    boundary_violation = zero_if_null(
        (F.col("first") < F.col("before.last")).cast("long")
    )
    lagged_stats = with_window_measures(
        file_stats, [], ["lowest", "highest", "file"], before=lag_row("last")
    )
    key_stats = df.groupBy(*layout.keys).agg(
        F.count("*").alias("rows"), F.sum(amount_col).alias("amount")
    )
    return union_all(
        [
            key_stats,
            lagged_stats.select((F.col("inside") + boundary_violation).alias("wrong")),
        ]
    ).agg(
        F.lit(layout.name).alias("layout_name"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        F.count("rows").alias("distinct_keys"),
        sum_money("amount").alias("amount_sum"),
        zero_if_null(F.sum("wrong")).alias("misplaced_rows"),
        F.lit(store.notes.get(TIMES_BUILT, {}).get(layout.name, 0)).alias(TIMES_BUILT),
    )


def _sort_into_segments(store: Store, layout: Layout, df: DataFrame) -> DataFrame:
    """Range-partition rows into sorted segments, each within one `run` if that column exists."""
    run_cols = ["run"] if "run" in df.columns else []
    # Run and partition ids both increase with the sort order, so their sum is unique per segment.
    first_label = F.lit((store.version + 1) * LABELS_PER_VERSION).cast("long")
    label = sum(map(F.col, run_cols), first_label + F.spark_partition_id())
    # Include the row id in the range partitioning to spread a skewed key across segments.
    return (
        df.repartitionByRange(*run_cols, *layout.keys, layout.row_id)
        .withColumn(SEGMENT_COLUMN, label)
        .drop("run")
        .sortWithinPartitions(SEGMENT_COLUMN, *layout.keys)
    )


def _assign_segments(new_df: DataFrame, layout: Layout, ranges: DataFrame) -> DataFrame:
    """Assign each new row to the last segment starting at or below its key, or else the first."""
    first_label = ranges.orderBy(_KEY_RANGE_ORDER).select(SEGMENT_COLUMN).first()[0]
    lower_bounds = ranges.select("lowest.*", F.struct(*_KEY_RANGE_ORDER).alias("start"))
    sort_cols = [*layout.keys, layout.row_id]
    return (
        with_window_measures(
            union_all([new_df, lower_bounds]),
            [],
            sort_cols,
            home=max_before(F.col("start")),
        )
        .filter(F.col("start").isNull())
        .select(
            *new_df.columns,
            F.coalesce(f"home.{SEGMENT_COLUMN}", F.lit(first_label)).alias(
                SEGMENT_COLUMN
            ),
        )
    )


def _rebuild_write(store: Store, layout: Layout, df: DataFrame) -> TableWrite:
    return replace(
        layout.name, _sort_into_segments(store, layout, df), **PARQUET_OPTIONS
    )


def _group_segment_runs(
    ranges: DataFrame, is_selected: Column, starts_run: Column
) -> tuple[DataFrame, list[str]]:
    """Return the selected segments with a `run` id increasing in key order, and their labels."""
    start_flag = starts_run.cast("long")
    numbered_df = with_window_measures(
        ranges, [], _KEY_RANGE_ORDER, earlier=sum_before(start_flag)
    )
    run_id = (F.col("earlier") + start_flag).alias("run")
    runs = materialize(numbered_df.filter(is_selected).select(SEGMENT_COLUMN, run_id))
    return runs, [row[SEGMENT_COLUMN] for row in runs.select(SEGMENT_COLUMN).collect()]


def _rewrite(
    store: Store, layout: Layout, df: DataFrame, runs: DataFrame, labels: Sequence[str]
) -> TableWrite:
    """Return a write replacing the segments in `runs` with `df`. No new segment spans two runs."""
    with_run_df = skew_aware_join(df, runs, SEGMENT_COLUMN).drop(SEGMENT_COLUMN)
    return replace(
        layout.name,
        _sort_into_segments(store, layout, with_run_df),
        labels,
        **PARQUET_OPTIONS,
    )


def _read_with_file_metadata(
    store: Store, layout: Layout, labels: Collection[str] | None = None
) -> DataFrame:
    """Read rows with their file `path`, row `position` and a `file` hash that is cheap to sort."""
    df = store.read(layout.name, labels)
    path = F.col("_metadata.file_path")
    position = F.col("_metadata.row_index")
    if not df.inputFiles():
        path, position = F.lit(""), F.lit(0)
    return df.withColumns(
        {"path": path, "position": position, "file": F.xxhash64(path)}
    )


def _read_with_segment(
    store: Store, layout: Layout, labels: Collection[str] | None = None
) -> DataFrame:
    df = _read_with_file_metadata(store, layout, labels)
    return df.withColumn(SEGMENT_COLUMN, _segment_from_path(F.col("path"))).drop(
        "path", "position", "file"
    )


def _segment_from_path(path: Column) -> Column:
    partition_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.substring_index(partition_dir, "=", -1)


def _key_ranges(df: DataFrame, layout: Layout, *flags: str) -> DataFrame:
    """Aggregate `_read_with_file_metadata` rows into per-segment key ranges and OR-ed flags."""
    key = F.struct(*layout.keys)
    flag_aggs = [F.max(flag).alias(flag) for flag in flags]
    path = F.max(F.when(F.col("position") == 0, F.col("path"))).alias("path")
    return (
        df.groupBy("file")
        .agg(path, F.min(key).alias("lowest"), F.max(key).alias("highest"), *flag_aggs)
        .groupBy(_segment_from_path(F.col("path")).alias(SEGMENT_COLUMN))
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            *flag_aggs,
        )
    )


def _find_overlaps(store: Store, layout: Layout) -> DataFrame:
    """Return key ranges flagged with `overlaps` and `is_tangled` (it or the next one overlaps)."""
    ranges = materialize(_key_ranges(_read_with_file_metadata(store, layout), layout))
    window_measures = {
        "reach": max_before(F.col("highest")),
        "next": lead_row("lowest"),
    }
    overlaps = F.coalesce(F.col("lowest") < F.col("reach"), F.lit(False))
    next_overlaps = F.col("next.lowest") < F.greatest("reach", "highest")
    return with_window_measures(ranges, [], _KEY_RANGE_ORDER, **window_measures).select(
        *_KEY_RANGE_ORDER,
        overlaps.alias("overlaps"),
        (overlaps | next_overlaps).alias("is_tangled"),
    )


def _measure_fragmentation(ranges: DataFrame) -> Fragmentation:
    return Fragmentation(*ranges.agg(F.count("*"), F.count_if("overlaps")).first())
