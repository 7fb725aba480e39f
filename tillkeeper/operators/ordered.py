"""Window calculations over groups too large for one task.

A standard window sends each group to a single task. Here rows are evenly range-partitioned by
(group, order), so a large group spans many partitions. The window is evaluated per partition and
then merged with the carry-over from the group's other partitions. A group can span partitions only
if it includes the first row of one, so the carry-over table has fewer than two rows per partition
and is broadcast.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null
from tillkeeper.sources.scratch import materialize

_PARTITION_COL = "_slice"
_GROUP_COL = "_group"
_PARTITION_START_COL = "_opens_slice"
# A materialized constant key, so that a whole table can be treated as a single group.
_GLOBAL_KEY_COL = "_all"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per partition and then merged.

    `over` evaluates `value` over an ordered window, `summary` aggregates a partition's values given
    their sort keys, and `merge` combines the partition-local result with the carry-over.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag_row(*columns: Column | str) -> WindowMeasure:
    """Build a measure for the previous row's `columns` as a struct; null on a group's first row."""
    return WindowMeasure(
        F.struct(*columns), lambda v, w: F.lag(v).over(w), F.max_by, F.coalesce
    )


def lead_row(*columns: Column | str) -> WindowMeasure:
    """Build a measure for the next row's `columns` as a struct; null on a group's last row."""
    return WindowMeasure(
        F.struct(*columns), lambda v, w: F.lead(v).over(w), F.min_by, F.coalesce
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the running sum over preceding rows; 0 if there are none."""
    return WindowMeasure(
        value,
        lambda v, w: zero_if_null(
            F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, -1))
        ),
        lambda v, _: F.sum(v),
        lambda local_sum, carry_over: local_sum + zero_if_null(carry_over),
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the running maximum over preceding rows; null if there are none."""
    return WindowMeasure(
        value,
        lambda v, w: F.max(v).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within groups of `keys` (null-safe).

    `order_by` sorts ascending with nulls first and must be unique within a group.
    """
    partitioned = _materialize_partitions(
        _range_partition_and_sort(df, *keys, *order_by)
    )
    return _drop_helper_columns(
        _scan(partitioned, partitioned, keys, order_by, measures)
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    score_col: str,
    id_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank within its group by `score_col` descending, with gaps after ties.

    Rows are also range-partitioned by `id_col`, so heavily tied scores do not cause skew.
    """
    order_by = ["_behind", id_col]
    partitioned = _materialize_partitions(
        _range_partition_and_sort(
            df.withColumn("_behind", -F.col(score_col)), *keys, *order_by
        )
    )
    preceding_count = sum_before(F.lit(1))
    ranked = _scan(
        partitioned, partitioned, keys, order_by, {"_earlier": preceding_count}
    )
    ranked = _scan(
        ranked, partitioned, [*keys, "_behind"], [id_col], {"_tied": preceding_count}
    )
    return ranked.select(
        *df.columns, (F.col("_earlier") - F.col("_tied") + 1).alias(output_col)
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: str, after: int = 0
) -> DataFrame:
    """Add stable, consecutive row numbers ordered by `order_by`, starting at `after` + 1."""
    partitioned = _materialize_partitions(
        _range_partition_and_sort(df, order_by).withColumn(
            output_col, _row_index_in_partition() + after + 1
        )
    )
    # Collect the partition sizes up front to avoid a join in each of the many downstream writes.
    sizes = dict(partitioned.groupBy(_PARTITION_COL).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    row_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<long>")[
        F.col(_PARTITION_COL)
    ]
    return _drop_helper_columns(
        partitioned.withColumn(output_col, F.col(output_col) + row_offset)
    )


def _range_partition_and_sort(df: DataFrame, *columns: str) -> DataFrame:
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION


def _materialize_partitions(sorted_df: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions to keep them stable across reads.
    helper_columns = {
        _PARTITION_COL: F.spark_partition_id(),
        _PARTITION_START_COL: _row_index_in_partition() == 0,
        _GLOBAL_KEY_COL: F.lit(0),
    }
    return materialize(sorted_df.withColumns(helper_columns))


def _drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop(_PARTITION_COL, _PARTITION_START_COL, _GLOBAL_KEY_COL)


def _scan(
    df: DataFrame,
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    local_window = Window.partitionBy(_PARTITION_COL, *keys).orderBy(*order_by)
    local_results = df.withColumns(
        {name: m.over(m.value, local_window) for name, m in measures.items()}
    )
    return _merge_partition_results(
        local_results, partitioned, keys, order_by, measures
    )


def _merge_partition_results(
    local_results: DataFrame,
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Merge `local_results` with the carry-over from each group's other partitions."""
    group_key = F.struct(_GLOBAL_KEY_COL, *keys)
    keyed = partitioned.withColumn(_GROUP_COL, group_key)
    if keys:
        boundary_groups = keyed.filter(_PARTITION_START_COL).select(_GROUP_COL)
        keyed = keyed.join(F.broadcast(boundary_groups), _GROUP_COL, "left_semi")
    group_window = Window.partitionBy(_GROUP_COL).orderBy(_PARTITION_COL)
    carry_overs = (
        keyed.groupBy(_PARTITION_COL, _GROUP_COL)
        .agg(
            *(
                m.summary(m.value, F.struct(*order_by)).alias(name)
                for name, m in measures.items()
            )
        )
        .coalesce(1)
        .select(
            _PARTITION_COL,
            _GROUP_COL,
            *(
                m.over(F.col(name), group_window).alias(f"_carry{name}")
                for name, m in measures.items()
            ),
        )
    )
    merged = {
        name: m.merge(F.col(name), F.col(f"_carry{name}"))
        for name, m in measures.items()
    }
    return (
        local_results.withColumn(_GROUP_COL, group_key)
        .join(F.broadcast(carry_overs), [_PARTITION_COL, _GROUP_COL], "left")
        .withColumns(merged)
        .select(local_results.columns)
    )
