from types import SimpleNamespace

import pytest

from starcast import filesystem, scratch
from starcast.operators.keyed import MAX_LISTED_KEYS, semi_join_with_pushdown
from starcast.session import create_literal_df
from starcast.sources.store import MAX_APPENDS, MAX_UPSERTS, Store, StoredTable
from tests.compare import assert_same_rows

SCHEMA = {"name": "string", "value": "bigint"}
KEYED_TABLE = StoredTable("keyed", SCHEMA, ("name",))
APPEND_TABLE = StoredTable("log", SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.mark.parametrize(("n_rows", "is_rewritten"), [(2, True), (20_000, False)])
def test_upserts_replace_whole_rows_and_rewrite_only_small_tables(
    spark, store, n_rows, is_rewritten
):
    expected = {f"k{i}": -1 for i in range(n_rows)}
    store.replace(
        KEYED_TABLE,
        spark.range(n_rows).selectExpr("concat('k', id) AS name", "-1 AS value"),
    )
    [first_part] = store.current().parts["keyed"]
    for i in range(MAX_UPSERTS + 2):
        changes = {None: i, f"k{i % 3}": None if i % 2 else i}
        expected |= changes
        with store.update() as version:
            version.upsert(
                KEYED_TABLE, create_literal_df(spark, changes.items(), SCHEMA)
            )
        assert_same_rows(store.read(KEYED_TABLE), expected.items())
        assert len(store.current().parts["keyed"]) <= MAX_UPSERTS
    assert (first_part not in store.current().parts["keyed"]) == is_rewritten


def test_appends_are_compacted_without_rewriting_large_part(spark, store):
    def create_range_df(*bounds):
        return spark.range(*bounds, numPartitions=1).selectExpr(
            "string(id) AS name", "id AS value"
        )

    store.replace(APPEND_TABLE, create_range_df(-100_000, 0))
    [large_part] = store.current().parts["log"]
    for i in range(50):
        with store.update() as version:
            version.append(APPEND_TABLE, create_range_df(i, i + 1))
        assert (
            large_part in version.parts["log"]
            and len(version.parts["log"]) <= MAX_APPENDS
        )
    with store.update() as noop_version:
        noop_version.append(APPEND_TABLE, create_range_df(0, 0))
    assert noop_version.parts == version.parts
    assert_same_rows(
        store.read(APPEND_TABLE).filter("value >= -1"), create_range_df(-1, 50)
    )


@pytest.mark.parametrize(
    ("n_keys", "pushed"),
    [(3, "In(value"), (MAX_LISTED_KEYS + 1, "GreaterThanOrEqual(value")],
)
def test_semi_join_pushes_key_filter_down_to_scan(spark, n_keys, pushed):
    stored_df = scratch.materialize(
        spark.range(2000).selectExpr("nullif(id, 0) AS value")
    )
    keys_df = spark.range(n_keys).selectExpr("nullif(3 * id, 3) AS value")
    matched_df = semi_join_with_pushdown(stored_df, keys_df, ["value"])
    assert_same_rows(matched_df, keys_df.filter("NOT value <=> 0"))
    assert pushed in matched_df._jdf.queryExecution().executedPlan().toString()


def test_scratch_tables_are_deleted_on_release(spark):
    with scratch.Scratch() as tables:
        first_path, second_path = [
            tables.materialize(spark.range(3)).inputFiles()[0] for _ in range(2)
        ]
        tables.release(keep_latest=1)
        assert not filesystem.exists(spark, first_path) and filesystem.exists(
            spark, second_path
        )
    assert not filesystem.exists(spark, second_path)


def test_interrupted_update_is_not_committed(spark, store):
    store.replace(KEYED_TABLE, create_literal_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(InterruptedError), store.update() as version:
        version.replace(KEYED_TABLE, create_literal_df(spark, [("a", 2)], SCHEMA))
        version.append(APPEND_TABLE, create_literal_df(spark, [("b", 2)], SCHEMA))
        version.notes["progress"] = 1
        raise InterruptedError
    assert_same_rows(store.read(KEYED_TABLE), [("a", 1)])
    assert store.read(APPEND_TABLE).isEmpty() and store.current().notes == {}


def test_readers_have_snapshot_isolation(spark, store):
    snapshot_df = store.replace(
        KEYED_TABLE, create_literal_df(spark, [("a", 1)], SCHEMA)
    )
    store.replace(KEYED_TABLE, create_literal_df(spark, [("b", 2)], SCHEMA))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(store.read(KEYED_TABLE), [("b", 2)])


def test_write_conflict_fails_the_later_commit(store):
    with pytest.raises(FileExistsError), store.update() as slow_writer:
        slow_writer.notes["writer"] = "slower"
        with store.update() as fast_writer:
            fast_writer.notes["writer"] = "faster"
    assert store.current().notes == {"writer": "faster"}


def test_materialize_writes_to_checkpoint_dir(spark):
    stored_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_spark)
