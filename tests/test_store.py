"""Test the table store and the shared checkpoint directory."""

import os
from types import SimpleNamespace

import pytest

from patronscope.sources.store import Store
from patronscope.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_checkpoint_dir,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "my store"), max_parts=3)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key string, n int")


def test_upserts_replace_by_key_across_compactions(store, rows):
    expected = {}
    for n, keys in enumerate([["a", "b", None], ["b"], ["c", None], [], ["a", "c"]]):
        with store.commit():
            store.upsert("t", rows(*((key, n) for key in keys)), ["key"])
        expected |= dict.fromkeys(keys, n)
        stored_rows = store.reopened().read("t").collect()
        assert (len(stored_rows), dict(stored_rows)) == (len(expected), expected)
    assert len(store.unused_folders()) == 3


def test_failed_commit_rolls_back_all_changes(store, rows):
    with store.commit():
        store.append("t", rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"), store.commit():
        store.replace("t", rows(("b", 2)))
        store.properties["note"] = "lost"
        store.append(
            "other",
            rows(("c", 3)).selectExpr("CAST(raise_error('stopped') AS INT) AS n"),
        )
    for instance in (store, store.reopened()):
        assert instance.read("t").collect() == [("a", 1)]
        assert "other" not in instance and not instance.properties


def test_conflicting_commit_is_rejected(store, rows):
    stale_store = store.reopened()
    with store.commit():
        store.append("t", rows(("a", 1)))
    with pytest.raises(FileExistsError), stale_store.commit():
        stale_store.append("t", rows(("b", 2)))
    assert store.reopened().read("t").collect() == [("a", 1)]


def test_partitioned_table_handles_null_values_and_empty_appends(store, rows):
    for batch in ([], [("a", 1), ("b", None)], [], [("c", -1)]):
        with store.commit():
            store.append("t", rows(*batch), partition_by=["n"])
    assert dict(store.read("t").collect()) == {"a": 1, "b": None, "c": -1}


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="nothing"):
        store.read("nothing")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        f"{spark.conf.get('spark.checkpoint.dir')}{os.sep}" in f for f in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=3)
    with store.commit():
        base_df = store.upsert(
            "t", spark.range(50_000).selectExpr("id", "0 AS version"), ["id"]
        )
    for version in range(1, 5):
        with store.commit():
            updates_df = spark.range(5 - version).selectExpr(
                "id", f"{version} AS version"
            )
            store.upsert("t", updates_df, ["id"])
    result_df = store.reopened().read("t")
    assert (
        set(base_df.inputFiles()) < set(result_df.inputFiles())
        and store.unused_folders()
    )
    assert dict(result_df.filter("version > 0").collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert result_df.count() == 50_000


def test_compaction_bounds_part_count_across_batches(spark, tmp_path):
    for batch_id in range(40):
        store = Store(spark, str(tmp_path), max_parts=6)
        with store.commit():
            store.append("log", spark.range(batch_id, batch_id + 1, 1, 1))
        assert (
            len({os.path.dirname(path) for path in store.read("log").inputFiles()}) <= 6
        )
    assert sorted(store.reopened().read("log").collect()) == [(n,) for n in range(40)]


def test_upsert_keeps_highest_version_regardless_of_write_order(store, rows):
    for batch in (
        [("a", 5), ("b", None)],
        [("a", 3), ("b", 1)],
        [("a", 4)],
        [("a", 2), ("c", 0)],
    ):
        with store.commit():
            store.upsert("t", rows(*batch), ["key"], newest_by=["n"])
    assert sorted(store.reopened().read("t").collect()) == [
        ("a", 5),
        ("b", 1),
        ("c", 0),
    ]


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    initial_entries = set(os.listdir(get_checkpoint_dir(spark)))
    with pytest.raises(KeyError), scratch_scope():
        run_concurrently(spark, lambda: materialize(outer_df, "passing"))
        assert set(os.listdir(get_checkpoint_dir(spark))) > initial_entries
        raise KeyError
    assert (
        set(os.listdir(get_checkpoint_dir(spark))) == initial_entries
        and outer_df.count() == 3
    )
