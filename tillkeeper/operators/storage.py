"""Storage monitoring over the file inventory: size, fragmentation and layout usage.

A *layout* is a physical copy of a table, sorted by a key unless it is a heap. With its files in
key order, a file *overlaps* if its min key is below the max key of an earlier file. *Fragmentation*
is the percentage of overlapping files: the higher it is, the more files a key lookup has to open.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null, percentage
from tillkeeper.operators.ordered import lead_row, max_before, with_window_measures
from tillkeeper.operators.rows import union_all
from tillkeeper.operators.workload import DASHBOARD_SECONDS, filter_slow_queries

LAYOUT_KEY = ("schema_name", "table_name", "layout_name")
READ_KINDS = ("seek", "scan", "lookup")
MB_PER_PAGE = 8 / 1024
BYTES_PER_MB = 2**20

REORGANIZE_ABOVE_PCT = 10
REBUILD_FROM_PCT = 30
MIN_FILES = 8


def summarize_file_usage(files: DataFrame) -> DataFrame:
    """Return allocated and used space: the total first, then each data file, then other files."""
    per_file = files.select(
        F.lit("file").alias("row_kind"),
        "file_id",
        "file_name",
        "file_path",
        "file_type",
        F.lit(1).cast("long").alias("file_count"),
        (F.col("size_pages") * MB_PER_PAGE).alias("size_mb"),
        (F.col("used_pages") * MB_PER_PAGE).alias("used_mb"),
    )
    total = files.agg(
        F.lit("total").alias("row_kind"),
        F.count("*").alias("file_count"),
        *_space_aggregates(),
    )
    return union_all([per_file, total]).orderBy(
        F.desc("row_kind"), F.col("file_type") != "ROWS", "file_name", "file_id"
    )


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, non-empty file count and size in MB per file-based table, plus a total."""
    is_first_row_in_file = F.col("_metadata.row_index") == 0
    sizes = union_all(
        df.select(
            F.when(is_first_row_in_file, F.col("_metadata.file_size")).alias("bytes")
        ).agg(
            F.lit([name, "total"]).alias("counts_for"),
            F.count("*").alias("rows"),
            F.count("bytes").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
        for name, df in tables.items()
    )
    return (
        sizes.withColumn("table_name", F.explode("counts_for"))
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("files").alias("file_count"),
            (zero_if_null(F.sum("bytes")) / BYTES_PER_MB).alias("size_mb"),
        )
    )


def find_fragmented_layouts(
    files: DataFrame,
    threshold_pct: float = REORGANIZE_ABOVE_PCT,
    min_files: int = MIN_FILES,
) -> DataFrame:
    """Recommend an action for each enabled layout above both thresholds, most fragmented first."""
    action = (
        F.when(_fragmentation_excess(REBUILD_FROM_PCT) >= 0, "REBUILD (ONLINE = ON)")
        .when(_fragmentation_excess(REORGANIZE_ABOVE_PCT) >= 0, "REORGANIZE")
        .otherwise("OK")
    )
    return (
        _find_layouts_over_thresholds(files, LAYOUT_KEY, threshold_pct, min_files)
        .orderBy((F.col("overlapping") / F.col("file_count")).desc(), *LAYOUT_KEY)
        .select(
            *LAYOUT_KEY,
            _fragmentation_pct(),
            "file_count",
            "record_count",
            action.alias("recommended_action"),
        )
    )


def build_maintenance_plan(files: DataFrame) -> DataFrame:
    """Return layouts needing maintenance, including disabled and small ones, with rewrite sizes."""
    needs_rebuild = _fragmentation_excess(REBUILD_FROM_PCT) >= 0
    return (
        _count_overlapping_files(files, LAYOUT_KEY)
        .filter(_fragmentation_excess(REORGANIZE_ABOVE_PCT) > 0)
        .select(
            *LAYOUT_KEY,
            _fragmentation_pct(),
            F.when(needs_rebuild, "REBUILD")
            .otherwise("REORGANIZE")
            .alias("upkeep_action"),
            F.when(needs_rebuild, F.col("file_count"))
            .otherwise(F.col("tangled_files"))
            .alias("files_to_rewrite"),
            F.when(needs_rebuild, F.col("pages"))
            .otherwise(F.col("tangled_pages"))
            .alias("pages_to_rewrite"),
        )
    )


def layout_usage(
    files: DataFrame, query_log: DataFrame, database: str, names: Sequence[str]
) -> DataFrame:
    """Count seeks, scans, lookups and updates per named layout; all are null if it is unused."""
    is_requested = F.col("layout_name").isin(*names)
    return (
        files.filter(is_requested)
        .select(*LAYOUT_KEY, "layout_type")
        .distinct()
        .join(
            _aggregate_layout_usage(query_log, database, is_requested),
            list(LAYOUT_KEY),
            "left",
        )
        .orderBy(*LAYOUT_KEY, "layout_type")
    )


def unused_layouts(files: DataFrame, query_log: DataFrame, database: str) -> DataFrame:
    """Return secondary layouts with no logged reads, along with their write and storage costs."""
    return (
        files.filter(F.col("layout_type") == "NONCLUSTERED")
        .groupBy(*LAYOUT_KEY)
        .agg(F.count("*").alias("file_count"), *_space_aggregates())
        .join(_aggregate_layout_usage(query_log, database), list(LAYOUT_KEY), "left")
        .filter(_total_reads() == 0)
        .select(
            *LAYOUT_KEY,
            zero_if_null("user_updates").alias("user_updates"),
            "file_count",
            "size_mb",
        )
        .orderBy(F.desc("size_mb"), *LAYOUT_KEY)
    )


def find_redundant_layouts(
    definitions: DataFrame, files: DataFrame, query_log: DataFrame, database: str
) -> DataFrame:
    """Return secondary layouts made redundant by another enabled layout of the same table.

    Each row includes the layout's size and usage. The reason is 'clustered_key' if the full
    clustered key is a prefix of its keys, or 'covered' if its keys are a prefix of another layout's
    keys and that layout also contains its extra columns. If two layouts cover each other, the one
    with the lower ID is retained. Column names are compared case-insensitively.
    """
    sizes = files.groupBy(*LAYOUT_KEY).agg(*_space_aggregates())
    return (
        _classify_redundancy(definitions)
        .join(sizes, list(LAYOUT_KEY), "left")
        .join(_aggregate_layout_usage(query_log, database), list(LAYOUT_KEY), "left")
        .select(
            "layout_id",
            *LAYOUT_KEY,
            "reason",
            zero_if_null("size_mb").alias("size_mb"),
            _total_reads().alias("user_reads"),
            zero_if_null("user_updates").alias("user_updates"),
        )
    )


def build_health_report(query_log: DataFrame, files: DataFrame) -> DataFrame:
    """Report slow queries, sizes and fragmentation as (section, subject, metric, metric_value)."""
    slow_queries = (
        filter_slow_queries(query_log, DASHBOARD_SECONDS)
        .groupBy(F.col("query_id").cast("string").alias("subject"))
        .agg((F.max("elapsed_ms") / 1000).alias("elapsed_seconds"))
    )
    sizes = files.groupBy(F.col("file_type").alias("subject")).agg(*_space_aggregates())
    labelled_files = files.withColumn(
        "subject", F.array_join(F.array(*LAYOUT_KEY), ".", "")
    )
    fragmented = _find_layouts_over_thresholds(
        labelled_files, ["subject"], REORGANIZE_ABOVE_PCT, MIN_FILES
    ).select(
        "subject",
        (100 * F.col("overlapping") / F.col("file_count")).alias("fragmentation_pct"),
    )
    sections = {
        "long_running": slow_queries,
        "size": sizes,
        "fragmentation": fragmented,
    }
    return union_all(
        df.unpivot("subject", None, "metric", "metric_value").select(
            F.lit(section).alias("section"), "*"
        )
        for section, df in sections.items()
    )


def _classify_redundancy(definitions: DataFrame) -> DataFrame:
    """Classify redundant layouts, self-joining only where one's keys are a prefix of another's."""

    def normalize_names(column: str) -> Column:
        return F.transform(
            F.array_compact(F.coalesce(column, F.array())), lambda name: F.lower(name)
        )

    def covers(candidate: Column, other: Column) -> Column:
        missing_columns = F.array_except(
            other.extras, F.concat(candidate.keys, candidate.extras)
        )
        return ~candidate.is_disabled & (
            (candidate.layout_type == "CLUSTERED") | (F.size(missing_columns) == 0)
        )

    columns = normalize_names("key_columns").alias("keys"), normalize_names(
        "extra_columns"
    ).alias("extras")
    layout = F.struct("layout_id", *LAYOUT_KEY, "layout_type", "is_disabled", *columns)
    shorter, longer = F.col("short"), F.col("long")
    keyed_layouts = definitions.select(*LAYOUT_KEY[:2], layout.alias("short")).filter(
        F.size(shorter.keys) > 0
    )
    key_prefixes = F.transform(longer.keys, lambda _, i: F.slice(longer.keys, 1, i + 1))
    layouts_by_prefix = keyed_layouts.withColumnRenamed("short", "long").withColumn(
        "keys", F.explode(key_prefixes)
    )
    pairs = keyed_layouts.withColumn("keys", shorter.keys).join(
        layouts_by_prefix, [*LAYOUT_KEY[:2], "keys"]
    )

    is_mutual = (shorter.keys == longer.keys) & covers(shorter, longer)
    is_covered = covers(longer, shorter) & (
        ~is_mutual | (longer.layout_id < shorter.layout_id)
    )
    is_clustered_key = (shorter.layout_type == "CLUSTERED") & ~shorter.is_disabled
    reasons = [
        pairs.filter(is_clustered_key).select(
            "long.*", F.lit("clustered_key").alias("reason")
        ),
        pairs.filter(is_covered).select("short.*", F.lit("covered").alias("reason")),
    ]
    secondary_layouts = union_all(reasons).filter(
        F.col("layout_type") == "NONCLUSTERED"
    )
    return secondary_layouts.groupBy("layout_id", *LAYOUT_KEY).agg(
        F.min("reason").alias("reason")
    )


def _total_reads() -> Column:
    return zero_if_null(sum(F.col(f"user_{kind}s") for kind in READ_KINDS))


def _space_aggregates() -> list[Column]:
    return [
        (zero_if_null(F.sum("size_pages")) * MB_PER_PAGE).alias("size_mb"),
        (zero_if_null(F.sum("used_pages")) * MB_PER_PAGE).alias("used_mb"),
    ]


def _aggregate_layout_usage(
    query_log: DataFrame, database: str, layout_filter: Column | None = None
) -> DataFrame:
    """Return access counts and last read times per logged layout, with an optional filter."""
    access_kind = F.col("access_kind")
    return (
        query_log.filter(F.col("database_name") == database)
        .select(
            "query_id",
            "start_time",
            F.posexplode("accesses").alias("access_no", "access"),
        )
        .select("query_id", "start_time", "access_no", "access.*")
        .filter(
            F.col("layout_name").isNotNull() if layout_filter is None else layout_filter
        )
        .drop("permission_name")
        .distinct()
        .groupBy(*LAYOUT_KEY)
        .agg(
            *(
                F.count_if(access_kind == kind).alias(f"user_{kind}s")
                for kind in (*READ_KINDS, "update")
            ),
            F.max(F.when(access_kind == "seek", F.col("start_time"))).alias(
                "last_user_seek"
            ),
            F.max(F.when(access_kind == "scan", F.col("start_time"))).alias(
                "last_user_scan"
            ),
        )
    )


def _find_layouts_over_thresholds(
    files: DataFrame, layout_key: Sequence[str], threshold_pct: float, min_files: int
) -> DataFrame:
    counts = _count_overlapping_files(files.filter(~F.col("is_disabled")), layout_key)
    return counts.filter(
        (_fragmentation_excess(threshold_pct) > 0) & (F.col("file_count") > min_files)
    )


def _count_overlapping_files(files: DataFrame, layout_key: Sequence[str]) -> DataFrame:
    """Count total files, overlapping files and files needing a rewrite per sorted layout.

    A file counts towards `tangled_files` if it or the next file overlaps. A reorganization
    rewrites only these files.
    """
    sort_columns = ["min_key", "max_key", "file_path", "file_id"]
    keyed_files = (
        files.filter(F.col("layout_type").isin("CLUSTERED", "NONCLUSTERED"))
        .filter(F.col("min_key").isNotNull() & F.col("max_key").isNotNull())
        .select(*layout_key, *sort_columns, "size_pages", "record_count")
    )
    is_overlapping = F.col("min_key") < F.col("reach")
    needs_rewrite = is_overlapping | (
        F.col("next.min_key") < F.greatest("reach", "max_key")
    )
    return (
        with_window_measures(
            keyed_files,
            layout_key,
            sort_columns,
            reach=max_before(F.col("max_key")),
            next=lead_row("min_key"),
        )
        .groupBy(*layout_key)
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_overlapping).alias("overlapping"),
            F.sum("record_count").alias("record_count"),
            F.sum("size_pages").alias("pages"),
            F.count_if(needs_rewrite).alias("tangled_files"),
            F.sum(F.when(needs_rewrite, F.col("size_pages"))).alias("tangled_pages"),
        )
    )


def _fragmentation_excess(threshold_pct: float) -> Column:
    """Return a value with the same sign as unrounded fragmentation minus `threshold_pct`."""
    return F.col("overlapping") * 100 - F.col("file_count") * threshold_pct


def _fragmentation_pct() -> Column:
    overlap_pct = percentage(F.col("overlapping"), F.col("file_count"))
    return overlap_pct.cast("decimal(5,2)").alias("fragmentation_pct")
