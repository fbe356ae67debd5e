"""Tests for the Feistel permutation and token shard write/read round trips."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from slipbook.llm import token_shards
from slipbook.llm.feistel import FeistelPermutation
from slipbook.llm.token_shards import (
    MANIFEST_FILE,
    read_sequences,
    shard_name,
    write_token_shards,
)
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

EOS_TOKEN_ID = 50256
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 500}


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


def split_on_eos(token_ids: list[int]) -> list[list[int]]:
    end_offsets = np.flatnonzero(np.equal(token_ids, EOS_TOKEN_ID)) + 1
    return sorted(
        part.tolist() for part in np.split(np.array(token_ids), end_offsets[:-1])
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all()
    assert (permutation.backward(slots) == indices).all()


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(10_000)
    first, second = (FeistelPermutation(10_000, key).forward(indices) for key in "ab")
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.04


def test_edge_case_rows_round_trip(spark, encoder, plain_ids, tmp_path):
    rows = make_edge_case_rows()
    index_df = write_token_shards(
        documents(spark, rows), encoder, str(tmp_path), **LAYOUT
    )
    index = index_df.orderBy("sequence").collect()
    sequences = list(read_sequences(tmp_path.as_uri()))
    assert sorted(entry.slot for entry in index) == list(range(len(sequences)))

    token_stream = np.concatenate(
        [sequences[entry.slot][: entry.n_tokens] for entry in index]
    )
    expected = [token for _, text in rows for token in plain_ids(text) + [EOS_TOKEN_ID]]
    assert split_on_eos(token_stream.tolist()) == split_on_eos(expected)
    assert {doc_id for entry in index for doc_id in entry.doc_ids} == {
        row[0] for row in rows
    }
    for entry in index[::97]:
        content = (tmp_path / shard_name(entry.shard)).read_bytes()
        assert (
            zlib.crc32(content[entry.byte_offset : entry.byte_offset + 128])
            == entry.crc32
        )
    assert {len(content) for content in read_shard_bytes(tmp_path)[:-1]} == {500 * 128}
    assert np.array_equal(
        list(read_sequences(tmp_path.as_uri(), 1234)), sequences[1234:]
    )


def test_shards_depend_on_shuffle_key_but_not_partitioning(spark, encoder, tmp_path):
    rows = [(i // 2, generate_text(i, 300)) for i in range(200)]

    def write_and_read_shards(
        dir_name: str, num_partitions: int, **options
    ) -> list[bytes]:
        docs_df = documents(spark, rows, num_partitions)
        write_token_shards(
            docs_df, encoder, str(tmp_path / dir_name), **LAYOUT, **options
        )
        return read_shard_bytes(tmp_path / dir_name)

    baseline = write_and_read_shards("first", 1, waves=1)
    assert (
        baseline
        == write_and_read_shards("again", 7, waves=2)
        != write_and_read_shards("other", 1, waves=1, key="epoch-1")
    )
    with pytest.raises(FileExistsError):
        write_and_read_shards("first", 1)


def test_worker_crash_mid_shard_leaves_no_partial_output(
    spark, encoder, tmp_path, monkeypatch
):
    docs_df = documents(spark, [(1, generate_text(1, 900))])
    original_write = token_shards._write_sequence

    def crash_on_first_attempt(file, *args):
        if TaskContext.get().attemptNumber() == 0 and file.tell():
            os._exit(1)
        return original_write(file, *args)

    write_token_shards(docs_df, encoder, f"{tmp_path}/calm", waves=1, **LAYOUT)
    monkeypatch.setattr(token_shards, "_write_sequence", crash_on_first_attempt)
    write_token_shards(docs_df, encoder, f"{tmp_path}/retried", waves=1, **LAYOUT)
    assert set(os.listdir(tmp_path / "retried")) == set(os.listdir(tmp_path / "calm"))
    assert read_shard_bytes(tmp_path / "retried") == read_shard_bytes(tmp_path / "calm")


def test_empty_table(spark, encoder, tmp_path):
    assert write_token_shards(documents(spark, []), encoder, str(tmp_path)).count() == 0
    assert (tmp_path / MANIFEST_FILE).exists()
    assert list(read_sequences(tmp_path.as_uri())) == []
