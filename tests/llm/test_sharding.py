"""Tests for shard balance, slot assignment and output files."""

import random
from collections import Counter, defaultdict

import pytest

from slipbook.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def make_variable_length_rows() -> list[tuple]:
    rng = random.Random(0)
    return [(i, generate_text(i, rng.randint(0, 40))) for i in range(4000)]


def assert_shards_balanced(spark, rows: list[tuple], shards: int) -> None:
    assignments = assign_shards(documents(spark, rows), shards).collect()
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.text, row.size) for row in assignments], expected
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / shards
    max_deviation = max(
        2 * TOLERANCE * target_size, max(row.size for row in assignments)
    )
    assert all(
        abs(shard_sizes[shard] - target_size) <= max_deviation
        for shard in range(shards)
    )


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_are_balanced_with_contiguous_slots(spark, shards):
    assert_shards_balanced(spark, make_variable_length_rows(), shards)


def test_shards_are_balanced_with_heavily_duplicated_text(spark):
    assert_shards_balanced(
        spark,
        make_variable_length_rows() + [(-i, generate_text(0, 30)) for i in range(2000)],
        16,
    )


def test_edge_case_rows(spark):
    assert_shards_balanced(spark, make_edge_case_rows(), 16)


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    columns = ["doc_id", "text", "key", "part", "shard", "slot"]
    write_shards(
        documents(spark, make_variable_length_rows(), 1), str(tmp_path / "shards"), 4
    )
    written_shards = spark.read.parquet(str(tmp_path / "shards"))
    assignments = assign_shards(documents(spark, make_variable_length_rows(), 9), 4)
    assert collect_sorted_rows(written_shards.select(*columns)) == collect_sorted_rows(
        assignments.select(*columns)
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 16).count() == 0
