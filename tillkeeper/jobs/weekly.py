"""Weekly maintenance job: integrity checks, compaction and a full backup."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null
from tillkeeper.jobs import backups
from tillkeeper.jobs.layouts import Layout, compact
from tillkeeper.jobs.runs import run_step
from tillkeeper.operators import integrity
from tillkeeper.operators.rows import row_counts, create_small_df, union_all
from tillkeeper.session import run_in_parallel
from tillkeeper.sources.database import Database
from tillkeeper.sources.store import Store, replace

VIOLATIONS = "integrity_violations"
CHECKS = {
    "orders_without_account": integrity.ORDER_ACCOUNT_FK,
    "lines_without_order": integrity.LINE_ORDER_FK,
    "lines_without_product": integrity.LINE_PRODUCT_FK,
}


def run_weekly_maintenance(
    store: Store,
    database: Database,
    layouts: Sequence[Layout],
    backup_location: str,
    run_date: date,
) -> DataFrame:
    """Check referential integrity, compact the store's layouts, then back up the tables.

    Violations are stored and do not fail the job. The first two steps are retried once. The backup
    replaces the previous one only once it is complete. A rerun in the same ISO week executes only
    the unfinished steps. Returns (step_no, step_name, subject, amount).
    """
    spark = store.spark
    tables = database.tables()
    run_id = f"weekly {run_date:%G-W%V}"

    def check_integrity() -> None:
        store.publish(
            replace(
                VIOLATIONS, integrity.find_violations(tables, list(CHECKS.values()))
            )
        )

    def compact_layouts() -> list[dict]:
        results = run_in_parallel(spark, lambda layout: compact(store, layout), layouts)
        return [
            {"subject": result.action, "amount": result.overlapping}
            for result in results
        ]

    def create_backup() -> None:
        backups.back_up_full(database, backup_location, overwrite=True)

    def is_backup_missing() -> bool:
        return not Store(spark, backup_location).version

    run_step(store, run_id, "integrity", check_integrity, retries=1)
    compaction_results = run_step(store, run_id, "upkeep", compact_layouts, retries=1)
    run_step(store, run_id, "backup", create_backup, is_due_again=is_backup_missing)

    backup = backups.open_backup(spark, backup_location, backups.FULL)
    backup_tables = {name: backup.read(name) for name in backup.notes["row_counts"]}
    step_metrics = {
        "integrity": _count_violations(store.read(VIOLATIONS)),
        "upkeep": create_small_df(
            spark, compaction_results, "subject string, amount bigint"
        )
        .groupBy("subject")
        .agg(F.sum("amount").alias("amount")),
        "backup": _unpivot_amounts(row_counts(**backup_tables)),
    }
    return union_all(
        df.select(F.lit(step_no).alias("step_no"), F.lit(name).alias("step_name"), "*")
        for step_no, (name, df) in enumerate(step_metrics.items(), start=1)
    )


def _count_violations(violations: DataFrame) -> DataFrame:
    counts = (
        zero_if_null(
            F.sum(
                F.when(
                    F.col("subject") == integrity.get_qualified_column(check),
                    F.col("occurrences"),
                )
            )
        ).alias(name)
        for name, check in CHECKS.items()
    )
    return _unpivot_amounts(violations.agg(*counts))


def _unpivot_amounts(amounts: DataFrame) -> DataFrame:
    return amounts.unpivot([], amounts.columns, "subject", "amount")
