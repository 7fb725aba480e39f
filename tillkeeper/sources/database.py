"""Access to a directory of tables and their change log."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.sources.schemas import CHANGE_LOG
from tillkeeper.sources.store import Store
from tillkeeper.sources.tables import read_table


class Database:
    """The current state of the tables at `location`, optionally limited to those in `include`.

    A store is a *live* database: its jobs log their changes, and its tables reflect all of them.
    A directory of input tables is a snapshot, and its change feed contains subsequent changes.
    """

    def __init__(
        self, spark: SparkSession, location: str, include: Collection[str] | None = None
    ):
        store = Store(spark, location)
        self.spark = spark
        self.is_live = store.version > 0
        self.store = (
            store if self.is_live else Store(spark, location, base_dir=location)
        )
        self.identity = store.identity
        self.table_names = [
            name for name in self.store.tables if include is None or name in include
        ]

    def tables(self) -> dict[str, DataFrame]:
        """Return a mapping of table names to DataFrames."""
        return {name: self.store.read(name) for name in self.table_names}

    def log(self) -> DataFrame:
        """Return the change log for customers and products."""
        if self.is_live:
            return self.store.read(CHANGE_LOG)
        return read_table(self.spark, self.store.location, "change_feed")

    def mark(self) -> int | None:
        """Return the high-water mark (last applied `seq`), or None if no changes were applied."""
        return self.log().agg(F.max("seq")).first()[0] if self.is_live else None

    def segment_ids(self) -> dict[str, list[str]]:
        """Return each table's segment IDs, which change whenever its files change."""
        return {name: list(self.store.segment_ids(name)) for name in self.table_names}
