"""Tests that approximate and sampled results stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slipbook.catalog import render_sql
from slipbook.plans.audits.billing import audit_sample, sample_slips_for_audit
from slipbook.plans.ledger import read_ledger
from slipbook.plans.receipts.punctuality import (
    approx_late_units,
    approx_payment_delay_quantiles,
)
from tests.compare import collect_sorted_rows, fetch_sql_rows

LEDGER_SQL = f"({render_sql('ledger')})"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_late_unit_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT year(datavencimento) AS ano, month(datavencimento) AS mes,
               count(*), count(DISTINCT (idcond, numloja))
        FROM {LEDGER_SQL}
        WHERE datavencimento < DATE '2026-03-02' AND (aberto OR datapagamento > datavencimento)
        GROUP BY ROLLUP (ano, mes)
        ORDER BY ano NULLS FIRST, mes NULLS FIRST
    """
    estimates = collect_sorted_rows(approx_late_units(spark, data_dir))
    for estimate, expected in zip(
        estimates, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('month', datavencimento)::DATE AS mes,
               list(datapagamento - datavencimento)
        FROM {LEDGER_SQL}
        WHERE datapagamento - datavencimento IS NOT NULL
        GROUP BY ROLLUP (mes)
        ORDER BY mes NULLS FIRST
    """
    estimates = collect_sorted_rows(approx_payment_delay_quantiles(spark, data_dir))
    for row, (month, delays) in zip(
        estimates, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert row[:2] == (month, len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert value in delays
            assert (
                sum(delay < value for delay in delays)
                <= (quantile + 0.005) * len(delays) + 1
            )
            assert (
                sum(delay <= value for delay in delays)
                >= (quantile - 0.005) * len(delays) - 1
            )


def test_audit_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    population_sql = f"SELECT idcond, list_sort(list(DISTINCT nossonumcnab)) FROM {LEDGER_SQL} GROUP BY idcond"
    populations = dict(fetch_sql_rows(population_sql, data_dir))
    sample = collect_sorted_rows(sample_slips_for_audit(spark, data_dir))

    sampled_slips = defaultdict(set)
    percentile_ranks = []
    for condominium_id, sample_rank, population_size, slip_number in sample:
        sampled_slips[condominium_id].add(slip_number)
        assert (sample_rank, population_size) == (
            len(sampled_slips[condominium_id]),
            len(populations[condominium_id]),
        )
        percentile_ranks.append(
            (populations[condominium_id].index(slip_number) + 0.5) / population_size
        )
    assert all(
        len(sampled_slips[key]) == min(20, len(slips))
        for key, slips in populations.items()
    )
    assert abs(sum(percentile_ranks) / len(percentile_ranks) - 0.5) < 2 / math.sqrt(
        len(percentile_ranks)
    )
    reordered_df = read_ledger(spark, data_dir).orderBy(F.desc("valor")).repartition(3)
    assert collect_sorted_rows(audit_sample(reordered_df, size=20, seed=0)) == sample
