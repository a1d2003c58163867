"""Tests for table storage, schema enforcement and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from lastleg.operators.keys import KeyViolation, validate_key
from lastleg.schema import EVENTS, PIN_AREAS
from lastleg.sources.declared import SchemaMismatch, conform_to_schema
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.scratch import iterate, create_scratch_folder, scratch_scope
from lastleg.sources.table import Batch, Table
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, "key int, value string")


def test_append_is_idempotent_per_batch(spark, tmp_path, rows):
    for batch, value in [
        (Batch("a", 0), "first"),
        (Batch("a", 1), "second"),
        (Batch("a", 0), "again"),
    ]:
        Table(spark, str(tmp_path)).append(rows((1, value)), batch)
    assert_same_rows(
        Table(spark, str(tmp_path)).read().collect(), [(1, "first"), (1, "second")]
    )


def test_append_rejects_schema_mismatch(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.append(rows((1, "a")))
    with pytest.raises(SchemaMismatch):
        table.append(rows((1, "a")).drop("value"))


def test_replace_leaves_table_unchanged_when_audit_fails(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "old")))
    with pytest.raises(KeyViolation):
        table.replace(
            rows((2, "a"), (2, "b")),
            audit=lambda staged_df: validate_key(staged_df, ["key"]),
        )
    assert_same_rows(table.read().collect(), [(1, "old")])


def test_concurrent_write_fails_without_overwriting_first_commit(spark, tmp_path, rows):
    def commit_concurrent_write(_):
        Table(spark, str(tmp_path)).replace(rows((1, "faster")))

    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(
            rows((1, "slower")), audit=commit_concurrent_write
        )
    assert Table(spark, str(tmp_path)).read().first().value == "faster"


def test_reads_use_snapshot_isolation(spark, tmp_path, rows):
    reader = Table(spark, str(tmp_path))
    writer = Table(spark, str(tmp_path))
    writer.replace(rows((1, "old")))
    snapshot_df = reader.read()
    writer.replace(rows((2, "new")))
    assert (snapshot_df.first().value, reader.read().first().value) == ("old", "new")


def test_replace_partition_does_not_rewrite_other_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    table.replace(rows((1, "a"), (11, "b"), (2, "c"), (None, "d")))
    other_partitions = {
        folder for folder in table.folders() if not folder.endswith(("key=1", "key=2"))
    }
    table.replace_partition(rows((1, "new"), (11, "ignored")), key=1)
    table.replace_partition(rows(), key=2)
    assert other_partitions < set(table.folders())
    assert_same_rows(table.read().collect(), [(1, "new"), (11, "b"), (None, "d")])


@pytest.mark.parametrize(
    ("max_changes", "period"), [(1, None), (16, None), (1, "nvl(key % 2, 9)")]
)
def test_upserts_insert_update_and_delete_by_key(
    spark, tmp_path, rows, max_changes, period
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], max_changes, period and expr(period)
    )
    table.upsert(rows((1, "a"), (2, "b"), (3, "c"), (None, "d")), Batch("test", 0))
    table.upsert(
        rows((1, "e"), (None, "f")),
        Batch("test", 1),
        clear=rows((1, ""), (2, ""), (3, "")),
    )
    table.upsert(rows((2, "g"), (4, "e")), Batch("test", 2))
    table.upsert(rows((1, "replayed")), Batch("test", 1))
    assert_same_rows(
        table.read().collect(), [(1, "e"), (2, "g"), (4, "e"), (None, "f")]
    )
    lookup_keys_df = rows((1, ""), (3, ""), (None, "")).select("key")
    assert_same_rows(table.matching(lookup_keys_df).collect(), [(1, "e"), (None, "f")])
    with pytest.raises(ValueError, match="part of the key"):
        table.matching(rows((1, "e")))


def test_minor_compaction_preserves_base_files_and_tombstones(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=1)
    table.upsert(
        spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value"),
        Batch("test", 0),
    )
    (base_folder,) = Table(spark, str(tmp_path)).folders()
    for batch_id in (1, 2, 3):
        table.upsert(
            rows((0, f"v{batch_id}")),
            Batch("test", batch_id),
            clear=rows((batch_id, "")),
        )
    assert Table(spark, str(tmp_path)).folders()[:-1] == [base_folder]
    assert_same_rows(table.read().filter("key <= 3").collect(), [(0, "v3")])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_to_schema_raises_on_cast_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    areas_df = spark.sql(
        "SELECT 1e30BD AS pin_code, 'North' AS zone_name, 'Ash' AS city_name"
    )
    with pytest.raises(PySparkException, match="pin_code does not fit bigint"):
        conform_to_schema(areas_df, PIN_AREAS).collect()


def test_conform_to_schema_reports_missing_column(spark):
    with pytest.raises(SchemaMismatch, match="event_ts"):
        conform_to_schema(make_df(spark, []).drop("event_ts"), EVENTS)


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark))
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_iterate_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = iterate(
        spark.range(1),
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: df.first().id == 3,
    )
    assert result_df.first().id == 3
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
