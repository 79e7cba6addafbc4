"""Table writes are atomic and never overwrite existing data."""

import tempfile
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import IntegrityError, TableExistsError
from tallyhouse.sources import versioned
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.sources.tables import (
    TableStore,
    LazyTables,
    clone_table,
    create_table_as,
    compute_fingerprint,
)
from tallyhouse.sources.versioned import DELETED_COLUMN, VersionedTable
from tests.support import assert_same_rows, get_file_mtimes, table


def _create_stakes_df(spark, *rows):
    return table(spark, "goal string, stake int", rows)


def _create_failing_df(spark):
    return _create_stakes_df(spark, ("a", 1), ("b", 2)).withColumn(
        "stake", expr("if(stake = 2, raise_error('stop'), stake)")
    )


def test_create_table_rejects_existing_table_and_leaves_it_intact(spark, target):
    create_table_as(_create_stakes_df(spark, ("a", 1)), target)
    with pytest.raises(TableExistsError):
        create_table_as(_create_stakes_df(spark, ("b", 2)), target)
    assert_same_rows(spark.read.parquet(target), [("a", 1)])


def test_failed_write_leaves_no_table_and_can_be_retried(spark, target):
    store = TableStore(spark, target)
    with pytest.raises(SparkRuntimeException, match="stop"):
        store.write("model/stakes", _create_failing_df(spark))
    assert not store.has("model/stakes")
    assert_same_rows(
        store.ensure("model/stakes", lambda: _create_stakes_df(spark, ("a", 1))),
        [("a", 1)],
    )
    assert_same_rows(
        store.ensure("model/stakes", lambda: _create_failing_df(spark)), [("a", 1)]
    )


def test_clone_shares_no_files_with_original(spark, tmp_path):
    original_df = create_table_as(
        _create_stakes_df(spark, ("a", 1), ("a", 1), (None, None)),
        str(tmp_path / "original"),
    )
    cloned_df = clone_table(spark, str(tmp_path / "original"), str(tmp_path / "copy"))
    assert cloned_df.schema == original_df.schema and not set(
        cloned_df.inputFiles()
    ) & set(original_df.inputFiles())
    assert_same_rows(cloned_df, original_df)


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def fingerprint_rows(*rows):
        return compute_fingerprint(table(spark, "a string, b string", rows))

    assert (
        fingerprint_rows(("x", None), ("y", "z"))
        == fingerprint_rows(("y", "z"), ("x", None))
        != fingerprint_rows((None, "x"), ("y", "z"))
    )


def test_append_does_not_rewrite_existing_files(spark, target):
    stakes = VersionedTable(spark, target)
    stakes.replace(_create_stakes_df(spark, ("a", 1)))
    mtimes_before = get_file_mtimes(target)
    stakes.append(_create_stakes_df(spark, ("a", 1), ("b", 2)))
    assert mtimes_before.items() <= get_file_mtimes(target).items()
    assert_same_rows(
        VersionedTable(spark, target).read(), [("a", 1), ("a", 1), ("b", 2)]
    )


def test_upserts_update_and_delete_rows_and_compact_at_threshold(
    spark, target, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_OPEN_CHANGES", 3)
    stakes = VersionedTable(spark, target, key=["goal"])
    initial_snapshot_df = stakes.replace(
        _create_stakes_df(spark, ("a", 1), ("b", 1), ("c", 1))
    )
    stakes.upsert(_create_stakes_df(spark, ("a", 2), ("d", 2)), batch=0)
    stakes.upsert(
        _create_stakes_df(spark, ("a", 3), ("b", 3), ("d", 3)).withColumn(
            DELETED_COLUMN, col("goal") != "a"
        ),
        batch=1,
    )
    assert_same_rows(stakes.read(), [("a", 3), ("c", 1)])
    assert not stakes.superseded()

    stakes.upsert(_create_stakes_df(spark, ("b", 4)), batch=2)
    assert (
        len(stakes.superseded()) == 4
        and stakes.has_batch(2)
        and not stakes.has_batch(3)
    )
    assert_same_rows(
        VersionedTable(spark, target, key=["goal"]).read(),
        [("a", 3), ("b", 4), ("c", 1)],
    )
    assert_same_rows(initial_snapshot_df, [("a", 1), ("b", 1), ("c", 1)])


@pytest.mark.parametrize("key", [[], ["id"]])
def test_compacting_small_deltas_limits_active_directories_without_rewriting_large_base(
    spark, target, monkeypatch, key
):
    def open_table():
        return VersionedTable(spark, target, key, period=col("id") % 2)

    monkeypatch.setattr(versioned, "MAX_OPEN_CHANGES", 6)
    base_files = set(
        open_table().replace(spark.range(40, 100_000, numPartitions=1)).inputFiles()
    )
    versioned_table = open_table()
    for batch_id in range(40):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        if key:
            versioned_table.upsert(
                batch_df.selectExpr(
                    f"stack(2, id, false, id + 40, true) AS (id, {DELETED_COLUMN})"
                ),
                batch_id,
            )
        else:
            versioned_table.append(batch_df, batch_id)
        assert (
            len(list(Path(target).iterdir())) - len(versioned_table.superseded()) <= 6
        )

    assert base_files < set(
        open_table().read().inputFiles()
    ) and open_table().has_batch(39)
    odd_ids_df = open_table().read(["1"]).filter("id < 100")
    assert_same_rows(
        odd_ids_df,
        [(row_id,) for row_id in range(1, 100, 2) if not (key and 40 <= row_id < 80)],
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, target):
    stakes = VersionedTable(spark, target)
    stakes.append(_create_stakes_df(spark, ("a", 1)), batch=7)
    with pytest.raises(IntegrityError, match="checkpoint is at 0"):
        stakes.has_batch(0)


def test_failed_upsert_leaves_table_readable(spark, target):
    stakes = VersionedTable(spark, target, key=["goal"])
    stakes.replace(_create_stakes_df(spark, ("a", 5)))
    with pytest.raises(SparkRuntimeException, match="stop"):
        stakes.upsert(_create_failing_df(spark))
    assert_same_rows(stakes.read(), [("a", 5)])


def test_reading_missing_table_raises_unless_schema_is_provided(spark, target):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, target).read()
    assert (
        VersionedTable(spark, target, schema=_create_stakes_df(spark).schema)
        .read()
        .isEmpty()
    )


def test_scratch_path_uses_checkpoint_or_temp_directory(spark):
    assert scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(_create_stakes_df(spark, ("a", 1)))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(unscoped_df).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 1


def test_lazy_tables_are_built_once_under_concurrent_access(spark):
    built_names = []
    tables = LazyTables(
        spark,
        ["a", "b"],
        lambda name: built_names.append(name) or _create_stakes_df(spark),
    )
    map_concurrently(spark, lambda _: tables["a"], range(8))
    assert built_names == ["a"]
