"""Recommend covering layouts for statements that perform full table scans.

Columns are extracted with regexes that handle simple SELECT, UPDATE and DELETE statements. Other
statements yield no recommendation. Names are lowercased because query text varies in case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null
from tillkeeper.operators.storage import MB_PER_PAGE
from tillkeeper.operators.workload import (
    LONG_QUERY_SECONDS,
    ran_longer_than,
    extract_running_statement,
    filter_user_queries,
)
from tillkeeper.sources.scratch import materialize

TABLE_KEY = ("schema_name", "table_name")

# Regex replacements applied in order to a lowercased statement. Literals become '?', but a string
# with a leading wildcard keeps its '%' prefix, as no sort order helps to match it.
NORMALIZATION_RULES = (
    (r"'(%?)[^']*'", "$1?"),
    (r"(?s)/\*.*?\*/|--[^\n]*", " "),
    (r"@\w+|\b\d+(\.\d+)?\b", "?"),
    (r"\s+", " "),
    (r"\?[?, ]*\?", "?"),
    (r" option ?\(.*", ""),
)

# Matches an identifier, optionally qualified by a table alias, that is not a function call.
_COLUMN_PATTERN = r"(?<![\w.])((?:\w+\.)?[a-z_]\w*+)(?! ?\(|\.)"
EQUALITY_FILTER_PATTERN = _COLUMN_PATTERN + r"(?: ?= ?%?\?| in \(%?\?)"
RANGE_FILTER_PATTERN = _COLUMN_PATTERN + r"(?: ?[<>]=? ?| between | like )\?"
JOIN_CONDITION_PATTERN = r"(\w+\.\w+ ?= ?\w+\.\w+)"
SELECT_LIST_PATTERN = r"^select (.*?) from "
WHERE_CLAUSE_PATTERN = r" where (.*)"
SQL_KEYWORDS = (
    "and as asc between by case desc distinct else end group having in is like not null or order "
    "then top when"
).split()


def recommend_layouts(
    query_log: DataFrame, files: DataFrame, database: str
) -> DataFrame:
    """Recommend one layout per table and sort key, ordered by descending total scan time.

    The sort key is a scanning statement's filter columns, equality predicates first, falling back
    to its join keys. Other referenced columns are included so the layout covers the statement. Keys
    that already have seeks in the log are excluded, as are tables missing from the inventory.
    `table_writes` and `table_size_mb` indicate the cost of maintaining an additional copy.
    """
    statement_costs = materialize(_aggregate_statement_costs(query_log, database))
    access_kind = F.col("access_kind")
    candidates = _with_layout_columns(
        statement_costs.filter(access_kind.isin("scan", "seek"))
    ).filter(F.col("sort_keys") != "")
    # Each statement explodes to one row per column; keep metrics on the first to count them once.
    is_first = zero_if_null("place") == 0
    metrics = ("queries", "long_queries", "elapsed_ms", "logical_reads")
    recommendations = (
        candidates.filter(access_kind == "scan")
        .select("*", F.posexplode_outer("extra_columns").alias("place", "extra_column"))
        .withColumns({metric: F.when(is_first, F.col(metric)) for metric in metrics})
        .groupBy(*TABLE_KEY, "sort_keys")
        .agg(
            F.array_join(F.sort_array(F.collect_set("extra_column")), ",").alias(
                "extra_columns"
            ),
            F.sum("queries").alias("scanning_queries"),
            F.sum("long_queries").alias("long_queries"),
            F.sum("elapsed_ms").alias("total_elapsed_ms"),
            F.sum("logical_reads").alias("total_logical_reads"),
            F.max_by("statement", F.struct("elapsed_ms", "statement")).alias(
                "costliest_statement"
            ),
        )
    )
    table_sizes = (
        files.filter(F.col("layout_type").isin("CLUSTERED", "HEAP"))
        .groupBy(*TABLE_KEY)
        .agg((F.sum("size_pages") * MB_PER_PAGE).alias("table_size_mb"))
    )
    write_counts = (
        statement_costs.filter(access_kind == "update")
        .groupBy(*TABLE_KEY)
        .agg(F.sum("queries").alias("writes"))
    )
    return (
        recommendations.join(
            candidates.filter(access_kind == "seek"),
            [*TABLE_KEY, "sort_keys"],
            "left_anti",
        )
        .join(table_sizes, list(TABLE_KEY))
        .join(write_counts, list(TABLE_KEY), "left")
        .select(
            *recommendations.columns,
            zero_if_null("writes").alias("table_writes"),
            "table_size_mb"
        )
        .orderBy(F.desc("total_elapsed_ms"), *TABLE_KEY, "sort_keys")
    )


def _aggregate_statement_costs(query_log: DataFrame, database: str) -> DataFrame:
    """Aggregate query costs by normalized statement, table and access kind."""
    statement = F.lower(extract_running_statement())
    for pattern, replacement in NORMALIZATION_RULES:
        statement = F.regexp_replace(statement, pattern, replacement)
    table_accesses = F.array_distinct(
        F.transform(
            "accesses", lambda a: a.dropFields("permission_name", "layout_name")
        )
    )
    return (
        filter_user_queries(query_log)
        .filter(F.col("database_name") == database)
        .withColumns({"statement": F.trim(statement), "touched": table_accesses})
        .select("query_id", "statement", "touched", "elapsed_ms", "logical_reads")
        .distinct()
        .select("*", F.inline("touched"))
        .groupBy("statement", *TABLE_KEY, "access_kind")
        .agg(
            F.count("*").alias("queries"),
            F.count_if(ran_longer_than(LONG_QUERY_SECONDS)).alias("long_queries"),
            F.sum("elapsed_ms").alias("elapsed_ms"),
            F.sum("logical_reads").alias("logical_reads"),
        )
    )


def _with_layout_columns(statement_costs: DataFrame) -> DataFrame:
    """Add the `sort_keys` and `extra_columns` of a covering layout for each statement and table."""
    where_clause = F.regexp_extract("statement", WHERE_CLAUSE_PATTERN, 1)
    join_conditions = F.array_join(
        F.regexp_extract_all("statement", F.lit(JOIN_CONDITION_PATTERN)), " "
    )
    clauses = F.concat_ws(
        " ",
        F.regexp_extract("statement", SELECT_LIST_PATTERN, 1),
        join_conditions,
        where_clause,
    )
    alias_pattern = F.concat(
        F.lit(r" \Q"), F.lower(F.concat_ws(".", *TABLE_KEY)), F.lit(r"\E (?:as )?(\w+)")
    )
    qualifiers = F.array_append(
        F.regexp_extract_all("statement", alias_pattern), F.lower(TABLE_KEY[1])
    )
    filter_columns = F.array_union(
        F.sort_array(_extract_table_columns(where_clause, EQUALITY_FILTER_PATTERN)),
        F.slice(_extract_table_columns(where_clause, RANGE_FILTER_PATTERN), 1, 1),
    )
    sort_keys = F.when(F.size("filters") > 0, F.col("filters")).otherwise(
        _extract_table_columns(join_conditions, _COLUMN_PATTERN)
    )
    extra_columns = F.array_except(
        _extract_table_columns(clauses, _COLUMN_PATTERN),
        F.concat("keys", F.lit(SQL_KEYWORDS)),
    )
    return (
        statement_costs.withColumn("qualifiers", qualifiers)
        .withColumn("filters", filter_columns)
        .withColumn("keys", sort_keys)
        .withColumn("sort_keys", F.array_join("keys", ","))
        .withColumn("extra_columns", F.sort_array(extra_columns))
    )


def _extract_table_columns(text: Column, pattern: str) -> Column:
    """Extract columns matching `pattern` from `text`, except those qualified by another table."""
    column_refs = F.transform(
        F.regexp_extract_all(text, F.lit(pattern)), lambda n: F.split(n, r"\.")
    )
    matching_refs = F.filter(
        column_refs, lambda n: (F.size(n) == 1) | F.array_contains("qualifiers", n[0])
    )
    return F.array_distinct(F.transform(matching_refs, lambda n: F.element_at(n, -1)))
