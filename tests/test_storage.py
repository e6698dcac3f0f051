"""Tests for atomic tables, snapshots and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from marquee.storage.files import MetadataFileSystem
from marquee.storage.scratch import materialize, new_scratch_path
from marquee.storage.snapshot import Snapshot
from marquee.storage.table import BatchId, Table
from tests.comparing import inject_failure, collect_sorted_rows


@pytest.fixture
def table(spark, folder) -> Table:
    return Table(spark, folder, "id bigint", {"ten": floor(col("id") / 10)})


def collect_ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_append_preserves_existing_rows_and_reads_are_snapshot_isolated(spark, table):
    table.append(spark.range(2))
    first_version_df = table.read()
    table.append(spark.range(1))
    assert collect_ids(table.read()) == [0, 0, 1]
    table.replace(spark.range(30, 31))
    assert collect_ids(table.read()) == [30]
    assert collect_ids(first_version_df) == [0, 1]


def test_failed_write_commits_nothing_and_can_be_retried(spark, folder):
    table = Table(spark, folder, "id bigint")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            inject_failure(spark.range(40, numPartitions=4), col("id") == 39),
            BatchId("a"),
        )
    assert not table.exists()
    table.append(spark.range(3), BatchId("a"))
    assert collect_ids(table.read()) == [0, 1, 2]


def test_read_returns_all_rows_after_oldest_commit_is_deleted(spark, table):
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 10))
    min(Path(table.path, "_commits").glob("0*.json")).unlink()
    assert collect_ids(Table(spark, table.path).read()) == list(range(30))


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b", 0),
    ):
        table.append(spark.range(1), batch)
    assert collect_ids(table.read()) == [0, 0, 0]


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.append(spark.range(0, 30, 5))
    unaffected_dirs = table.folders({"ten=0", "ten=2"})
    table.merge(
        spark.range(10, 20),
        lambda target_df, deletes_df: target_df.subtract(deletes_df),
    )
    assert collect_ids(table.read()) == [0, 5, 20, 25]
    assert table.folders() == unaffected_dirs


def test_table_is_readable_by_path_but_rejects_mismatched_schema_or_partitioning(
    spark, table
):
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path)
    table.append(spark.range(1))
    assert collect_ids(Table(spark, table.path).read()) == [0]
    with pytest.raises(TypeError, match="id:bigint"):
        Table(spark, table.path, "id string")
    with pytest.raises(ValueError, match="ten"):
        Table(spark, table.path).append(spark.range(1))


def test_compaction_preserves_rows_and_batch_ids_and_leaves_old_dirs_unreferenced(
    spark, table
):
    def list_unreferenced_dirs() -> list[Path]:
        referenced_dirs = {Path(folder).parent for folder in table.folders()}
        return [
            path
            for path in Path(table.path, "data").iterdir()
            if path not in referenced_dirs
        ]

    table.append(spark.range(0, 20, 10), BatchId("a", 0))
    table.append(spark.range(1, 2), BatchId("a", 1))
    assert list_unreferenced_dirs() == []
    table.replace(table.read({"ten=0"}), {"ten=0"})
    table.append(spark.range(1, 2), BatchId("a", 1))
    assert collect_ids(table.read()) == [0, 1, 10]
    assert (len(table.folders()), len(list_unreferenced_dirs())) == (2, 1)


def test_merge_fails_on_concurrent_commit(spark, table):
    table.append(spark.range(1))
    concurrent_writer = Table(spark, table.path, table.schema, table.partition_by)

    def merge_with_concurrent_append(target_df, changes_df):
        concurrent_writer.append(spark.range(5, 6))
        return target_df.union(changes_df)

    with pytest.raises(FileExistsError):
        table.merge(spark.range(1, 2), merge_with_concurrent_append)
    assert collect_ids(Table(spark, table.path, table.schema).read()) == [0, 5]


def test_publish_text_does_not_overwrite_existing_file(spark, folder):
    fs = MetadataFileSystem(spark)
    fs.publish_text(f"{folder}/note", "Vé")
    with pytest.raises(FileExistsError):
        fs.publish_text(f"{folder}/note", "other")
    assert fs.read_text(f"{folder}/note") == "Vé"


def test_snapshot_write_is_atomic_across_tables(spark, folder):
    with pytest.raises(Exception, match="made-up failure"):
        Snapshot(spark, folder).write(
            {"a": spark.range(1), "b": inject_failure(spark.range(1))}
        )
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, folder).read("a")

    Snapshot(spark, folder).write({"a": spark.range(2), "b": spark.range(0)})
    assert collect_ids(Snapshot(spark, folder).read("a")) == [0, 1]
    with pytest.raises(FileExistsError):
        Snapshot(spark, folder).write({"a": spark.range(3)})


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")
