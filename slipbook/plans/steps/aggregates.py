"""Report aggregations as individual jobs. Spark prunes the aggregates that are not selected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.plans.entries import read_entries
from slipbook.plans.reports import portfolio
from slipbook.plans.reports.per_entry import (
    compute_entry_totals,
    read_entry_slips,
    read_unit_summary,
)


def _read_condominium_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return portfolio.read_condominium_summary(spark, data_dir).select(
        "condominio", *metrics
    )


def _read_debtor_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return portfolio.read_delinquent_units(spark, data_dir).select(
        *portfolio.NAMED_UNIT_KEY, *metrics
    )


def _read_entry_unit_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return read_unit_summary(spark, data_dir).select("entrada", "unidade", *metrics)


def _read_entry_metrics(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    totals = compute_entry_totals(
        read_entries(spark, data_dir), read_unit_summary(spark, data_dir)
    )
    return totals.select("entrada", *metrics)


@job
def distinct_entry_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's reportable slips, without duplicates from the account line join."""
    return read_entry_slips(spark, data_dir).drop("copies")


@job
def billed_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billed units per listed condominium."""
    return _read_condominium_metrics(spark, data_dir, "total_unidades")


@job
def delinquent_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units with an open slip per listed condominium."""
    return _read_condominium_metrics(spark, data_dir, "unidades_inadimplentes")


@job
def paid_and_open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid and open slips per listed condominium."""
    return _read_condominium_metrics(
        spark, data_dir, "boletos_pagos", "boletos_em_aberto"
    )


@job
def paid_and_open_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid and open amounts per listed condominium."""
    return _read_condominium_metrics(
        spark, data_dir, "valor_total_pago", "valor_total_em_aberto"
    )


@job
def interest_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the interest received (payments above the billed amount) per listed condominium."""
    return _read_condominium_metrics(spark, data_dir, "total_juros_recebidos")


@job
def debtor_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open slip count and open amount per delinquent unit."""
    return _read_debtor_metrics(spark, data_dir, "meses_em_aberto", "valor_em_aberto")


@job
def debtor_oldest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest open billing month per delinquent unit, comparing months as strings."""
    return _read_debtor_metrics(spark, data_dir, "mes_mais_antigo")


@job
def unit_slip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slips per entry and unit."""
    return _read_entry_unit_metrics(spark, data_dir, "total_boletos")


@job
def unit_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, settled, exactly paid and overpaid slips per entry and unit."""
    count_columns = (
        "meses_em_aberto",
        "meses_pagos",
        "pagos_em_dia",
        "pagos_com_juros",
    )
    return _read_entry_unit_metrics(spark, data_dir, *count_columns)


@job
def unit_interest_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the interest paid per entry and unit, rounding each slip to cents first."""
    return _read_entry_unit_metrics(spark, data_dir, "total_juros_pagos")


@job
def unit_open_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open amounts per entry and unit."""
    return _read_entry_unit_metrics(spark, data_dir, "valor_em_aberto")


@job
def standing_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units in good standing and delinquent units per entry."""
    return _read_entry_metrics(spark, data_dir, "adimplentes", "inadimplentes")


@job
def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all listed condominiums into a single row of totals."""
    return portfolio.compute_portfolio_totals(
        portfolio.read_condominium_summary(spark, data_dir)
    )


@job
def rows_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by report and entry. `entrada` is null for the portfolio reports."""
    entry_counts = _read_entry_metrics(spark, data_dir, "registros", "unidades").toDF(
        "entrada", "slip_detail", "unit_summary"
    )
    portfolio_counts = grand_totals(spark, data_dir).select(
        F.lit(None).alias("entrada"),
        F.col("total_condominios").alias("condominium_summary"),
        F.col("unidades_inadimplentes").alias("delinquent_units"),
    )
    entry_counts, portfolio_counts = (
        df.unpivot("entrada", None, "relatorio", "linhas")
        for df in (entry_counts, portfolio_counts)
    )
    return entry_counts.union(portfolio_counts)


@job
def grand_totals_as_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six `grand_totals` and the delinquency rate as seven label/value rows."""
    return portfolio.build_headline_metrics(
        portfolio.read_condominium_summary(spark, data_dir)
    )
