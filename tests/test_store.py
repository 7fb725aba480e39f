import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tillkeeper.jobs.incremental import fold_appends
from tillkeeper.sources import scratch
from tillkeeper.sources.store import SEGMENT_COLUMN, Store, append, replace
from tillkeeper.sources.tables import read_table


def ids(df):
    return sorted(row[0] for row in collect_tuples(df))


def test_reads_have_snapshot_isolation(spark):
    store = Store(spark)
    store.publish(append("t", spark.range(2)), notes={"a": 1})
    first_df = store.read("t")
    appended_df = store.publish(append("t", spark.range(2, 3)), notes={"b": 2})["t"]
    second_df = store.read("t")
    store.publish(replace("t", spark.range(9, 10)))

    reopened = Store(spark, store.location)
    assert (ids(first_df), ids(appended_df), ids(second_df)) == ([0, 1], [2], [0, 1, 2])
    assert ids(reopened.read("t")) == [9]
    assert reopened.notes == {"a": 1, "b": 2}


def test_publish_commits_nothing_if_any_write_fails(spark):
    store = Store(spark)
    store.publish(replace("t", spark.range(1)))
    failing_df = spark.range(1).select(F.raise_error("broken").cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.publish(
            replace("t", spark.range(5)), append("u", failing_df), notes={"done": True}
        )

    reopened = Store(spark, store.location)
    assert (ids(reopened.read("t")), reopened.tables, reopened.notes) == (
        [0],
        ["t"],
        {},
    )
    (orphan_dir,) = [path for path in reopened.unused_folders() if "/tables/t/" in path]
    assert ids(spark.read.parquet(orphan_dir)) == [0, 1, 2, 3, 4]


def test_conflicting_commit_is_rejected(spark):
    first_writer = Store(spark)
    second_writer = Store(spark, first_writer.location)
    first_writer.publish(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish(notes={"by": "second"})
    assert Store(spark, first_writer.location).notes == {"by": "first"}


def test_replace_overwrites_only_selected_segments(spark):
    store = Store(spark)
    store.publish(
        replace("t", spark.range(6).withColumn(SEGMENT_COLUMN, F.col("id") % 3))
    )
    original_segments = store.segments("t")
    store.publish(
        replace("t", spark.range(7, 8).withColumn(SEGMENT_COLUMN, F.lit(1)), ["1", "2"])
    )
    assert ids(store.read("t")) == [0, 3, 7]
    assert ids(store.read("t", ["1", "2"])) == [7]
    assert store.segments("t")["0"] == original_segments["0"]


def test_copied_store_can_be_used_as_input(spark, tiny_dir, tmp_path):
    store = Store(spark, str(tmp_path / "a"), base_dir=tiny_dir)
    products_df = read_table(spark, tiny_dir, "products")
    store.publish(
        append(
            "products", products_df.limit(1).withColumn("product_id", -products_df[0])
        )
    )
    copy_dir = str(shutil.copytree(tmp_path / "a", tmp_path / "b"))

    assert read_table(spark, copy_dir, "products").count() == products_df.count() + 1
    assert (
        Store(spark, base_dir=copy_dir).read("products").count()
        == products_df.count() + 1
    )


def test_existing_store_can_be_reopened_with_base_tables(spark, tiny_dir):
    store = Store(spark)
    store.publish(append("t", spark.range(1)))
    with pytest.raises(LookupError, match="no table 'products'"):
        store.read("products")
    assert not Store(spark, store.location, tiny_dir).read("products").isEmpty()


def test_append_compaction_preserves_rows_and_reduces_segments(spark):
    store = Store(spark)
    for row_id in range(5):
        store.publish(append("t", spark.range(row_id, row_id + 1, numPartitions=1)))
        fold_appends(store, "t", fan_in=2)
    assert ids(store.read("t")) == [0, 1, 2, 3, 4]
    assert len(store.segments("t")) == 2


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert ids(outer_df) == [0, 1, 2]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
