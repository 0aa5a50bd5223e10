from pathlib import Path

import pytest

from orgatlas import scratch
from orgatlas.sources.store import ConcurrentUpdateError, Store
from tests.support import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_append_resolves_columns_by_name_and_applies_defaults(spark, store):
    with store.update() as txn:
        txn.create("t", "id bigint, name string, mark string", defaults={"mark": "no"})
    assert_rows_equal(store.read("t"), [])
    with store.update() as txn:
        txn.append("t", spark.sql("SELECT 'a' AS name, 1 AS id"), verify=True)
        txn.append("t", spark.sql("SELECT 'yes' AS mark, 2 AS id"))
        with pytest.raises(ValueError, match="surname"):
            txn.append("t", spark.sql("SELECT 'b' AS surname"))
    assert_rows_equal(store.read("t"), [(1, "a", "no"), (2, None, "yes")])


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    store.write("a", spark.range(1))
    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
        assert store.read("a").count() == 1
        raise InterruptedError
    assert store.read("a").count() == 1 and "b" not in store.snapshot()


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, store):
    original_df = store.write("t", spark.range(2))
    with store.update() as txn:
        updated_df = txn.read("t").selectExpr("id + 10 AS id", "'moved' AS outcome")
        assert txn.replace("t", updated_df, hidden=["outcome"]).columns == [
            "id",
            "outcome",
        ]
    assert_rows_equal(original_df, [(0,), (1,)])
    assert_rows_equal(store.read("t"), [(10,), (11,)])


def test_reopened_store_loads_latest_commit(spark, store):
    for version in range(1, 14):
        with store.update() as txn:
            txn.properties["number"] = version
        assert Store(spark, store.root).snapshot().properties == {"number": version}


def test_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as txn:
        txn.replace("t", spark.range(1))
        store.write("t", spark.range(2))
    assert store.read("t").count() == 2


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    store.write("t", spark.range(1))
    old_folders = store.snapshot().folders("t")
    with store.update() as txn:
        txn.replace("t", spark.range(2))
        assert store.superseded() == []
    assert store.superseded() == old_folders and Path(old_folders[0]).exists()


def test_scratch_storage_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in scratch.stage(session.range(3)).inputFiles()
    )
    assert Store(session).root.startswith(str(tmp_path))
