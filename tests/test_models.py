"""Test ML model accuracy on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slipbook.catalog import render_sql
from slipbook.defaults import AS_OF, HISTORY_START
from slipbook.functions.dates import month_start
from slipbook.functions.slips import is_open
from slipbook.models import bad_debt, late_risk, payer_profiles, receipts_forecast
from slipbook.plans.ledger import read_ledger
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.made_up import make_single_unit_tables, make_slip, write_tables

LEDGER_SQL = f"({render_sql('ledger')})"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def beats_constant_baseline(labels: pd.Series, scores: pd.Series) -> bool:
    return ((labels - scores) ** 2).mean() < np.var(labels)


def mask_future_outcomes(ledger, cutoff_date: date):
    """Null out payment dates on or after `cutoff_date` and mask status codes to prevent leakage."""
    payment_date = F.when(F.col("datapagamento") < cutoff_date, F.col("datapagamento"))
    return ledger.withColumns({"datapagamento": payment_date, "situacao": F.lit(50)})


def test_late_payment_risk_on_held_out_months(spark, medium_dir):
    predictions = late_risk.predict_late_payment(spark, medium_dir).toPandas()
    assert roc_auc(predictions.atrasou, predictions.risco) >= 0.85
    assert beats_constant_baseline(predictions.atrasou, predictions.risco)


def test_late_payment_labels_match_sql(spark, awkward_dir):
    predictions = late_risk.predict_late_payment(spark, awkward_dir)
    expected_sql = f"""
        SELECT idcond, numloja, date_trunc('month', datavencimento)::DATE AS mes,
               bool_or(aberto OR datapagamento > datavencimento + 30) IS TRUE AS atrasou
        FROM {LEDGER_SQL}
        WHERE datavencimento BETWEEN DATE '2025-10-01' AND DATE '2026-01-31'
        GROUP BY 1, 2, 3
    """
    assert_matches_sql(predictions.drop("risco"), expected_sql, awkward_dir)
    assert all(0 <= row.risco <= 1 for row in predictions.collect())


def test_late_payment_features_do_not_leak_target_month(spark, small_dir):
    month = date(2025, 10, 1)
    ledger = read_ledger(spark, small_dir)
    full_features, masked_features = (
        late_risk.build_late_payment_examples(df)
        .where(F.col("mes") == month)
        .drop("atrasou")
        for df in (ledger, mask_future_outcomes(ledger, month))
    )
    assert (
        collect_sorted_rows(full_features) == collect_sorted_rows(masked_features) != []
    )


@pytest.mark.parametrize("history", [[], ["2025-01-10"]])
def test_late_payment_risk_with_minimal_training_data(spark, tmp_path, history):
    slips = [
        make_slip(day, 40, day[:7], day, day, 10, 10)
        for day in [*history, "2025-10-10"]
    ]
    predictions = late_risk.predict_late_payment(
        spark, write_tables(tmp_path, **make_single_unit_tables(slips))
    )
    (row,) = predictions.collect()
    assert 0 <= row.risco <= 0.5


def test_segments_have_low_variance_and_are_ordered_by_delay(spark, medium_dir):
    units = payer_profiles.segment_units(spark, medium_dir).toPandas()
    features = units[payer_profiles.FEATURES]
    inertia = (
        ((features - features.groupby(units.segmento).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.25 * ((features - features.mean()) ** 2).to_numpy().sum()
    mean_delays = units.groupby("segmento").atraso.mean()
    assert (
        list(mean_delays.index) == [1, 2, 3, 4] and mean_delays.is_monotonic_increasing
    )
    assert units.groupby(payer_profiles.FEATURES).segmento.nunique().max() == 1


def test_payment_behavior_features_match_sql(spark, awkward_dir):
    expected_sql = f"""
        SELECT idcond, numloja, avg((delay > 0)::INT) AS parte_atrasada,
               avg(aberto::INT) AS parte_aberta, avg(least(greatest(delay, 0), 90)) / 90 AS atraso
        FROM (SELECT *, coalesce(datapagamento, DATE '2026-03-02') - datavencimento AS delay
              FROM {LEDGER_SQL})
        WHERE datavencimento < DATE '2026-03-02' AND (aberto OR datapagamento IS NOT NULL)
        GROUP BY idcond, numloja
    """
    units = payer_profiles.segment_units(spark, awkward_dir)
    assert_matches_sql(units.drop("segmento"), expected_sql, awkward_dir)


@pytest.mark.parametrize("delays", [[0.5], [0.0, 0.9], [0.0, 1e-9, 2e-9, 1.0]])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, delays):
    rows = [(1.0, 0.0, delay) for delay in delays * 3]
    units = payer_profiles.with_segment(
        spark.createDataFrame(rows, payer_profiles.FEATURES), 4
    )
    segments = units.select("segmento", "atraso").distinct()
    assert collect_sorted_rows(segments) == list(enumerate(delays, start=1))


def test_forecast_beats_naive_last_month_baseline(spark, medium_dir):
    ledger = read_ledger(spark, medium_dir)
    forecast = receipts_forecast.forecast_monthly_receipts(spark, medium_dir).toPandas()
    october = receipts_forecast.forecast_receipts(
        ledger, date(2025, 10, 1), 1
    ).toPandas()
    baseline = forecast.idcond.map(
        october.set_index("idcond").realizado.astype(float)
    ).fillna(0)
    actual = forecast.realizado.astype(float)
    assert (forecast.previsto - actual).abs().sum() < (baseline - actual).abs().sum()


def test_forecast_reports_actuals_without_leakage(spark, awkward_dir):
    first_month = date(2025, 11, 1)
    ledger = read_ledger(spark, awkward_dir)
    full_forecast, masked_forecast = (
        receipts_forecast.forecast_receipts(df, first_month, 3)
        for df in (ledger, mask_future_outcomes(ledger, first_month))
    )
    expected_sql = f"""
        SELECT idcond, mes,
               coalesce(sum(valorpagamento) FILTER (date_trunc('month', datapagamento) = mes), 0)
                   AS realizado
        FROM (SELECT *, unnest(['2025-11-01', '2025-12-01', '2026-01-01'])::DATE AS mes
              FROM {LEDGER_SQL} WHERE valorpagamento IS NOT NULL)
        GROUP BY idcond, mes
        HAVING min(datapagamento) < DATE '2025-11-01'
    """
    assert_matches_sql(full_forecast.drop("previsto"), expected_sql, awkward_dir)
    assert_same_rows(
        full_forecast.drop("realizado").collect(),
        masked_forecast.drop("realizado").collect(),
    )
    assert all(0 <= row.previsto < np.inf for row in full_forecast.collect())


def backtest_losses(ledger, roll_rates, months: int) -> pd.DataFrame:
    """Return the `lost` label, `loss_rate` and `claim` for each slip unpaid `months` months ago."""
    unpaid_slips = bad_debt.snapshot_unpaid_slips(
        ledger, [month_start(AS_OF, -months)], once_issued=True
    )
    rate = bad_debt.loss_rate(roll_rates, months)
    claim = F.greatest(F.col("valor").cast("double"), F.lit(0)).alias("claim")
    return unpaid_slips.select(
        is_open().alias("lost"), rate.alias("loss_rate"), claim
    ).toPandas()


def test_loss_rates_generalize_to_held_out_condominiums(large_ledger):
    is_held_out = F.col("idcond") % 2 == 0
    roll_rates = bad_debt.estimate_roll_rates(
        large_ledger.where(~is_held_out), HISTORY_START, AS_OF
    )
    held_out_ledger = large_ledger.where(is_held_out)
    backtest = pd.concat(
        backtest_losses(held_out_ledger, roll_rates, months) for months in (12, 15, 18)
    )
    assert roc_auc(backtest.lost, backtest.loss_rate) >= 0.85
    assert beats_constant_baseline(backtest.lost, backtest.loss_rate)
    assert backtest.loss_rate.sum() == pytest.approx(backtest.lost.sum(), rel=0.1)


def test_loss_rates_generalize_to_year_after_training(large_ledger):
    roll_rates = bad_debt.estimate_roll_rates(
        large_ledger, HISTORY_START, month_start(AS_OF, -12)
    )
    backtest = backtest_losses(large_ledger, roll_rates, 12)
    assert roc_auc(backtest.lost, backtest.loss_rate) >= 0.85
    assert beats_constant_baseline(backtest.lost, backtest.loss_rate)
    assert backtest.loss_rate.sum() == pytest.approx(backtest.lost.sum(), rel=0.25)


def test_prior_year_provision_approximates_remaining_open_balance(large_ledger):
    roll_rates = bad_debt.estimate_roll_rates(
        large_ledger, HISTORY_START, month_start(AS_OF, -12)
    )
    backtest = backtest_losses(large_ledger, roll_rates, 12)
    provision = backtest.claim @ backtest.loss_rate
    actual_loss = backtest.claim @ backtest.lost
    assert provision == pytest.approx(actual_loss, rel=0.25)
    assert backtest.claim.sum() != pytest.approx(actual_loss, rel=0.25)


def test_provisions_are_positive_and_bounded_by_open_balance(spark, awkward_dir):
    provisions = bad_debt.estimate_bad_debt(spark, awkward_dir)
    expected_sql = f"""
        SELECT idcond, count(DISTINCT numloja) AS unidades, count(*) AS boletos,
               sum(valor) AS valor_em_aberto
        FROM {LEDGER_SQL}
        WHERE aberto AND valor > 0
        GROUP BY idcond
    """
    assert_matches_sql(
        provisions.drop("provisao", "cobertura"), expected_sql, awkward_dir
    )
    assert all(0 < row.provisao <= row.valor_em_aberto for row in provisions.collect())
