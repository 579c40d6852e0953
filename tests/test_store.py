"""Test that changes to a store's tables are committed atomically."""

import shutil

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from batchgate.session import run_concurrently
from batchgate.sources.locations import Location
from batchgate.sources.scratch import materialize, scratch_scope
from batchgate.sources.store import Store, StoreError
from tests.helpers import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "the [first] store"))


def test_appends_accumulate_and_snapshots_are_immutable(spark, store):
    snapshots = [store.snapshot()]
    for number in range(5):
        store.publish(
            snapshots[-1], append={"numbers": spark.range(number, number + 1)}
        )
        snapshots.append(store.snapshot())
    store.publish(snapshots[-1], replace={"numbers": spark.range(9, 10)})

    assert [snapshot.version for snapshot in snapshots] == list(range(6))
    assert_same_rows(snapshots[2]["numbers"], [(0,), (1,)])
    assert_same_rows(snapshots[5].since(snapshots[3], "numbers"), [(3,), (4,)])
    assert_same_rows(store.snapshot()["numbers"], [(9,)])


def test_publish_commits_nothing_if_any_write_fails(spark, store):
    base = store.publish(
        store.snapshot(), append={"a": spark.range(1), "b": spark.range(1)}
    )
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.publish(base, append={"a": spark.range(5), "b": failing_df})
    assert store.snapshot() == base
    assert store.snapshot()["a"].count() == 1


def test_publish_rejects_stale_snapshot(spark, store):
    base = store.snapshot()
    store.publish(base, append={"a": spark.range(1)})
    with pytest.raises(StoreError, match="Another job"):
        store.publish(base, append={"a": spark.range(5)})
    assert store.snapshot()["a"].count() == 1


def test_store_can_be_copied_to_new_location(spark, store, tmp_path):
    store.publish(store.snapshot(), append={"a": spark.range(3)})
    copied_df = Store(
        spark, str(shutil.copytree(store.location, tmp_path / "copy"))
    ).snapshot()["a"]
    assert copied_df.count() == 3
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_update_rewrites_only_affected_files(spark, store):
    before = store.publish(
        store.snapshot(), append={"a": spark.range(6, numPartitions=3)}
    )
    affected_df, remaining_snapshot = before.take_out("a", spark.range(1))
    after = store.publish(
        remaining_snapshot, append={"a": affected_df.withColumn("note", F.lit("new"))}
    )
    assert_same_rows(
        after["a"], [(number, "new" if number < 2 else None) for number in range(6)]
    )
    assert len(set(before["a"].inputFiles()) & set(after["a"].inputFiles())) == 2


def test_create_requires_gene_list_and_unused_location(spark, store):
    with pytest.raises(StoreError, match="gene list"):
        store.create(spark.range(1))
    genes_df = spark.createDataFrame([("g1",), ("g1",)], "gene_id string")
    snapshot = store.create(genes_df)
    assert_same_rows(snapshot["genes"], [("g1", None)])
    assert all(
        snapshot[name].isEmpty() for name in ("experiments", "de_results", "ingest_log")
    )
    with pytest.raises(StoreError, match="already a store"):
        store.create(genes_df)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files
    assert all(str(tmp_path) in path for path in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outside_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        (files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside").inputFiles()
        )
        assert Location(spark, files[0]).exists()
    assert not Location(spark, files[0]).exists()
    assert outside_df.count() == 3
