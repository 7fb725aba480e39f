"""Change data capture (CDC) feed: one row per changed record, with before and after images.

`seq` gives the commit order. Rows may arrive late or more than once; rows with the same `seq` are
duplicates. `old_row` is null for an insert and `new_row` is null for a delete.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import moment
from tillkeeper.operators.ordered import with_row_number
from tillkeeper.sources.schemas import IMAGE, IMAGE_FIELDS, TrackedTable


def filter_by_tables(feed: DataFrame, *tables: TrackedTable) -> DataFrame:
    """Filter the change feed to the given tables."""
    return feed.filter(F.col("table_name").isin([table.feed_name for table in tables]))


def action_type() -> Column:
    """Return 'DELETE', 'INSERT' or 'UPDATE' based on which row images are present."""
    return (
        F.when(F.col("new_row").isNull(), "DELETE")
        .when(F.col("old_row").isNull(), "INSERT")
        .otherwise("UPDATE")
    )


def is_update() -> Column:
    """True for a change with both before and after images."""
    return F.col("old_row").isNotNull() & F.col("new_row").isNotNull()


def is_column_assigned(column: str) -> Column:
    """True for an update that assigns `column`, even if its value is unchanged."""
    return is_update() & F.coalesce(
        F.array_contains("updated_columns", column), F.lit(False)
    )


def row_image(table: TrackedTable, **overrides: Column) -> Column:
    """Build a row image struct from the current row of `table`, applying column `overrides`."""
    fields = {name: F.col(name) for name in table.columns} | overrides
    return F.struct(
        *(
            F.lit(fields.get(name)).cast(dtype).alias(name)
            for name, dtype in IMAGE_FIELDS.items()
        )
    )


def to_change_feed(
    df: DataFrame,
    table: TrackedTable,
    old_row: Column | None = None,
    new_row: Column | None = None,
    assigned: Sequence[str] = (),
) -> DataFrame:
    """Convert rows of `table` to the change feed schema, plus each row's originating `source_no`.

    `df` must contain the table's key, source_no, seq, statement_id, action_user and action_ts.
    """
    return df.select(
        "seq",
        "statement_id",
        F.lit(table.feed_name).alias("table_name"),
        F.col(table.key).alias("record_id"),
        "action_user",
        "action_ts",
        F.lit(list(assigned) or None).cast("array<string>").alias("updated_columns"),
        F.lit(old_row).cast(IMAGE).alias("old_row"),
        F.lit(new_row).cast(IMAGE).alias("new_row"),
        "source_no",
    )


def with_statement_metadata(
    df: DataFrame, table: TrackedTable, user: str, run_time: datetime, after_seq: int
) -> DataFrame:
    """Add statement metadata for `to_change_feed`; all rows use the first seq as statement_id."""
    return with_row_number(df, "seq", table.key, after_seq).withColumns(
        {
            "statement_id": F.lit(after_seq + 1).cast("long"),
            "action_user": F.lit(user),
            "action_ts": moment(run_time),
        }
    )
