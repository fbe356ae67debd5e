"""Test that the slip-to-account join scales its task count with input size and splits hot keys."""

import pytest

from slipbook.catalog import render_sql
from slipbook.operators import joins
from slipbook.plans.changes.versions import reproduce_unit_summary
from slipbook.plans.reports.per_entry import read_entry_slips
from tests.compare import assert_matches_sql
from tests.made_up import make_slip, write_tables

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def billed(data_dir, slip_numbers: list[int]) -> str:
    """Write one condominium with a unit per item in `slip_numbers`, billed by that open slip."""
    return write_tables(
        data_dir,
        boleto=[
            make_slip(str(n), 10, "2026-01", "2026-01-10", None, 7, None)
            for n in set(slip_numbers)
        ],
        contas=[
            (str(number), 1, str(unit)) for unit, number in enumerate(slip_numbers)
        ],
        lojas=[(1, str(unit)) for unit in range(len(slip_numbers))],
        condominios=[(1, "Solar")],
        controle=[("Solar", True)],
    )


@pytest.mark.parametrize("tasks_per_core", [3, 9])
def test_partition_size_stays_bounded_as_slip_count_grows(
    spark, tmp_path, tasks_per_core
):
    n_slips = (
        tasks_per_core * spark.sparkContext.defaultParallelism * ROWS_PER_TASK // 2
    )
    data_dir = billed(tmp_path, list(range(n_slips)))
    partition_sizes = read_entry_slips(spark, data_dir).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == n_slips and max(partition_sizes) <= ROWS_PER_TASK


def test_skewed_slip_number_is_split_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    data_dir = billed(tmp_path, [0] * 10_000 + list(range(1, 501)))
    partition_sizes = read_entry_slips(spark, data_dir).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 10_500 and max(partition_sizes) < 5_000
    summary = reproduce_unit_summary(spark, data_dir)
    assert_matches_sql(summary, render_sql("reproduce_unit_summary"), data_dir)
