"""Jobs that return each derived report column alongside its source columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from slipbook.catalog import job
from slipbook.defaults import RUN_TIME
from slipbook.functions import money, names, slips
from slipbook.plans.entries import read_entries
from slipbook.plans.reports.per_entry import read_unit_summary, with_formatted_dates
from slipbook.plans.reports.portfolio import (
    compute_portfolio_totals,
    read_condominium_summary,
)
from slipbook.sources.tables import read_table

_UNIT_COUNT_COLUMNS = ("unidades_inadimplentes", "total_unidades")


def _read_slips_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_table(spark, data_dir, "boleto").withColumns(columns)


@job
def slips_with_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all slips, with the overpaid or underpaid amount for those that are settled."""
    return _read_slips_with_columns(
        spark, data_dir, difvalor=slips.payment_difference()
    )


@job
def slips_with_payment_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each slip as unpaid, overpaid, underpaid or paid exactly."""
    return _read_slips_with_columns(spark, data_dir, tipodif=slips.payment_kind())


@job
def slips_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each slip as settled, open or other."""
    return _read_slips_with_columns(spark, data_dir, status=slips.slip_status())


@job
def units_with_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open slip count and resulting delinquency status per entry and unit."""
    summary = read_unit_summary(spark, data_dir)
    return summary.select("entrada", "unidade", "meses_em_aberto", "status_unidade")


@job
def slips_with_printed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all slips with their due and payment dates formatted as in the reports."""
    return with_formatted_dates(read_table(spark, data_dir, "boleto"))


@job
def slips_with_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all slips, settled or not, with the paid minus billed amount rounded to cents."""
    return _read_slips_with_columns(
        spark, data_dir, diferenca=slips.rounded_excess_amount()
    )


@job
def slips_with_zero_for_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all slips with null amounts coalesced to zero, matching how totals treat them."""
    amounts = {name: money.coalesce_zero(name) for name in ("valor", "valorpagamento")}
    return _read_slips_with_columns(spark, data_dir, **amounts)


@job
def delinquency_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed condominium's percentage of delinquent units and underlying counts."""
    summary = read_condominium_summary(spark, data_dir)
    return summary.select("condominio", *_UNIT_COUNT_COLUMNS, "perc_inadimplencia")


@job
def printed_delinquency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the portfolio delinquency rate, a ratio of sums rather than a mean of percentages."""
    totals = compute_portfolio_totals(read_condominium_summary(spark, data_dir))
    return totals.select(
        *_UNIT_COUNT_COLUMNS, money.format_percent(*_UNIT_COUNT_COLUMNS).alias("taxa")
    )


@job
def slips_with_printed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all slips with the amount formatted as currency, as in the headline metrics."""
    return _read_slips_with_columns(
        spark, data_dir, valor_impresso=money.format_currency("valor")
    )


@job
def entries_with_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with the slug used in its file names."""
    return read_entries(spark, data_dir).withColumn("slug", names.slug("entrada"))


@job
def entries_with_sheet_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with the sheet name of its detail-only workbook."""
    return read_entries(spark, data_dir).withColumn("aba", names.sheet_name("entrada"))


@job
def entries_with_file_name(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each entry with its candidate file name, before checking for collisions."""
    file_name = names.entry_file_name(names.ENTRY_PREFIX, "entrada", run_time)
    return read_entries(spark, data_dir).withColumn("arquivo", file_name)
