"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.sources.files import TempFolder

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors. It is removed when the application ends."""
    folder = TempFolder(spark, _get_scratch_root(spark))
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table provides
    size statistics for join planning and supports column pruning.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this scope's scratch folders on exit, so streams do not accumulate them."""
    scoped_folders: list[TempFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
