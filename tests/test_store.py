"""Test that store commits are atomic and intermediate tables are written to the shared folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from firmlink import InputError, Store, scratch
from firmlink.sources.store import ConcurrentCommitError, Table
from tests.helpers import create_df, rows, count_input_rows

STOCK_TABLE = Table("stock", ("item",), {"amount": "sum(amount)"}, looked_up_by="item")
NOTES_TABLE = Table("notes")
STOCK_SCHEMA = "item long, seq long, name string, amount long"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def upsert_stock(store, *records):
    with store.commit() as commit:
        commit.merge(STOCK_TABLE, create_df(store.spark, STOCK_SCHEMA, records))


def test_upsert_applies_merge_rules_with_null_safe_keys(store):
    upsert_stock(store, (1, 5, "new", 1), (None, 1, "old", 1), (2, 1, "kept", 1))
    upsert_stock(store, (1, 4, "stale", 2), (None, 2, None, 2))
    assert rows(store.read(STOCK_TABLE)) == [
        (None, 2, None, 3),
        (1, 5, "new", 3),
        (2, 1, "kept", 1),
    ]

    keys_df = create_df(store.spark, "item long", [(1,), (1,), (9,)])
    assert rows(store.read(STOCK_TABLE, matching=keys_df)) == [(1, 5, "new", 3)]


def test_lookup_includes_bucketed_rows_and_later_upserts(spark, store):
    upsert_stock(store, *((item or None, 1, "old", 1) for item in range(100)))
    store.compact(bucket_rows=10)
    upsert_stock(store, (None, 2, "a", 1), (7, 2, "b", 1), (-1, 2, "c", 1))

    reopened = Store(spark, store.folder)
    keys_df = create_df(spark, "item int", [(-1,), (7,), (8,)])
    assert len(list(Path(reopened.paths(STOCK_TABLE)[0]).glob("_bucket=*"))) == 10
    assert rows(reopened.read(STOCK_TABLE, keys_df)) == [
        (-1, 2, "c", 1),
        (7, 2, "b", 2),
        (8, 1, "old", 1),
    ]
    assert reopened.read(STOCK_TABLE).count() == 101


def test_row_counts_do_not_require_table_scan(spark, store):
    upsert_stock(store, (1, 1, "a", 1), (None, 1, None, 1), (2, 1, "b", 1))
    upsert_stock(store)
    upsert_stock(store, (1, 2, "c", 1), (1, 2, "c", 1), (None, 2, "", 1))
    reopened = Store(spark, store.folder)
    assert count_input_rows(spark, lambda: rows(reopened.read(STOCK_TABLE))) == 6
    assert count_input_rows(spark, lambda: reopened.compact(bucket_rows=2)) == 6
    assert count_input_rows(spark, lambda: reopened.compact(bucket_rows=2)) == 0
    assert rows(reopened.read(STOCK_TABLE)) == [
        (None, 2, "", 2),
        (1, 2, "c", 3),
        (2, 1, "b", 1),
    ]
    assert (store.row_count(STOCK_TABLE), reopened.row_count(STOCK_TABLE)) == (6, 3)


def test_row_counts_are_computed_when_missing_from_manifest(spark, store):
    upsert_stock(store, *((item, 1, "old", 1) for item in range(40)))
    (manifest_path,) = Path(store.folder).glob("_commits/*.json")
    manifest = json.loads(manifest_path.read_text())
    manifest["tables"][0].pop("row_counts", None)
    manifest_path.with_name(f"{2:010d}.json").write_text(json.dumps(manifest))

    store.refresh()
    upsert_stock(store, (40, 2, "new", 1))
    store.compact(bucket_rows=20)
    assert len(list(Path(store.paths(STOCK_TABLE)[0]).glob("_bucket=*"))) == 3
    assert rows(store.read(STOCK_TABLE), "item") == [(item,) for item in range(41)]


def test_bucketed_table_can_be_overwritten_with_empty_df(spark, store):
    upsert_stock(store, (1, 1, "a", 1))
    with store.commit() as commit:
        commit.replace(
            STOCK_TABLE, store.read(STOCK_TABLE).where("amount > 1"), buckets=2
        )
    assert rows(store.read(STOCK_TABLE)) == []


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    upsert_stock(store, (1, 1, "a", 1))
    with pytest.raises(SparkRuntimeException), store.commit() as commit:
        commit.merge(STOCK_TABLE, create_df(spark, STOCK_SCHEMA, [(1, 2, "b", 1)]))
        commit.merge(
            NOTES_TABLE,
            spark.range(1).select(F.raise_error("disk full").cast("string")),
        )
    reopened = Store(spark, store.folder)
    assert rows(reopened.read(STOCK_TABLE)) == [(1, 1, "a", 1)]
    assert len(reopened.unused_paths()) == 1
    with pytest.raises(InputError):
        reopened.read(NOTES_TABLE)


def test_uncommitted_writes_are_not_visible_to_readers(spark, store):
    upsert_stock(store, (1, 1, "a", 1))
    with store.commit() as commit:
        commit.merge(STOCK_TABLE, create_df(spark, STOCK_SCHEMA, [(1, 2, "b", 1)]))
        assert rows(commit.written(STOCK_TABLE)) == [(1, 2, "b", 1)]
        assert rows(Store(spark, store.folder).read(STOCK_TABLE)) == [(1, 1, "a", 1)]


def test_conflicting_commit_fails_and_can_be_retried(spark, store):
    second_writer = Store(spark, store.folder)
    upsert_stock(store, (1, 1, "a", 1))
    with pytest.raises(ConcurrentCommitError):
        upsert_stock(second_writer, (1, 2, "b", 1))
    second_writer.refresh()
    upsert_stock(second_writer, (1, 2, "b", 1))
    assert rows(second_writer.read(STOCK_TABLE)) == [(1, 2, "b", 2)]


def test_store_opens_latest_version_and_compacts_to_plain_parquet(spark, store):
    for seq in range(6):
        upsert_stock(store, (seq % 2, seq, str(seq), 1))
        assert Store(spark, store.folder).version == seq + 1
    store.compact()
    (path,) = store.paths(STOCK_TABLE)
    assert rows(store.spark.read.parquet(path)) == [(0, 4, "4", 3), (1, 5, "5", 3)]


def test_schema_evolution_allows_new_columns_but_rejects_key_and_type_changes(
    spark, store
):
    upsert_stock(store, (1, 1, "a", 1))
    evolved_df = create_df(
        spark, f"{STOCK_SCHEMA}, colour string", [(2, 2, "b", 1, "red")]
    )
    with store.commit() as commit:
        commit.merge(STOCK_TABLE, evolved_df)
    assert rows(store.read(STOCK_TABLE), "item", "colour") == [(1, None), (2, "red")]
    with pytest.raises(ValueError, match="stored as string"), store.commit() as commit:
        commit.merge(STOCK_TABLE, evolved_df.withColumn("colour", F.lit(1)))
    with pytest.raises(ValueError, match="keyed by"), store.commit() as commit:
        commit.merge(Table("stock", ("name",)), evolved_df)


def test_temporary_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_df = scratch.materialize(session.range(2))
    paths_before = set(tmp_path.rglob("*"))
    with scratch.temporary_tables(session):
        (temp_df,) = scratch.run_concurrently(
            session, scratch.materialize, [session.range(3)]
        )
        assert Path(temp_df.inputFiles()[0].removeprefix("file://")).is_relative_to(
            tmp_path
        )
        with scratch.temporary_tables(session, keep_last=True):
            result_df = scratch.materialize(scratch.materialize(session.range(4)))
        assert result_df.count() == 4 and len(list(tmp_path.glob("*/*"))) == 3
    assert set(tmp_path.rglob("*")) == paths_before and retained_df.count() == 2


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_lookup_is_lazy_and_prunes_to_one_bucket(spark, tmp_path):
    table = Table("items", ("id",), looked_up_by="id")
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace(table, spark.range(1000), buckets=10)
    keys_df = spark.range(7, 8)
    assert count_input_rows(spark, lambda: store.read(table, keys_df)) == 0
    assert count_input_rows(spark, store.read(table, keys_df).collect) < 200
    assert rows(store.read(table, keys_df)) == [(7,)]
