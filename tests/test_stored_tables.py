"""Test versioned and partitioned tables, and shared scratch storage for intermediate results."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slipbook import scratch
from slipbook.folders import Folder
from slipbook.sinks.partitioned import PartitionedTable
from slipbook.sinks.tables import Version, VersionedTable
from tests.compare import collect_sorted_rows


def make_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value long")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(2))
    with pytest.raises(Exception, match="made up"):
        table.commit(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "made up").isNull())
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]

    table.commit(spark.range(1))
    assert [table.read(version).count() for version in table.history()] == [1, 2]


def test_existing_version_cannot_be_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(2))
    with pytest.raises(FileExistsError):
        table.publish(replace(table.latest(), folder=table.write(spark.range(3))))
    assert table.read().count() == 2


def test_latest_version_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    table = VersionedTable(spark, str(tmp_path))
    for version_number in range(20):
        table.publish(Version(version_number, "unused", {}, {}))
        assert table.latest().number == version_number


def test_partitioned_table_replace_upserts_deletes_and_skips_replayed_batches(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), F.col("key"))

    def apply_batch(batch_id: int, keys: str, **values) -> None:
        keys_df = make_key_value_df(spark, **dict.fromkeys(keys)).select("key")
        table.replace(keys_df, make_key_value_df(spark, **values), batch_id)

    apply_batch(0, "abc", a=1, b=1, c=1)
    apply_batch(1, "ab", a=2)
    apply_batch(1, "a", a=99)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 1)]

    apply_batch(2, "c", c=None)
    apply_batch(3, "b", b=4)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 4), ("c", None)]
    apply_batch(4, "abc")
    assert collect_sorted_rows(table.read()) == []


def test_partitioned_table_add_is_idempotent_per_batch(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), F.col("key"))
    for batch_id in (1, 2, 2, 3, 4):
        table.add(
            make_key_value_df(spark, a=1, **{str(batch_id): batch_id}),
            ["key"],
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        ("1", 1),
        ("2", 2),
        ("3", 3),
        ("4", 4),
        ("a", 4),
    ]


def test_single_row_update_reads_and_rewrites_one_partition(spark, tmp_path, capsys):
    table = PartitionedTable(spark, str(tmp_path), F.col("key"))
    table.load(
        make_key_value_df(spark, **{str(number): number for number in range(200)})
    )
    files_before = set(table.read().inputFiles())
    update_df = make_key_value_df(spark, **{"7": 1})
    (affected_file,) = table.read_around(update_df).inputFiles()
    table.add(update_df, ["key"], 0)

    files_after = set(table.read().inputFiles())
    assert len(files_before) == len(
        files_after
    ) == 8 and files_before - files_after == {affected_file}
    assert collect_sorted_rows(table.read(update_df.select("key"))) == [("7", 8)]
    table.read().explain()
    assert not re.search("Exchange|Aggregate|Join|Union", capsys.readouterr().out)


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    with scratch.landed(spark, spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        checkpoint_dir in file.parents
        and checkpoint_dir.exists()
        and not file.parent.exists()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
