"""Filters that select the entries, slips and units included in the reports."""

from pyspark.sql import DataFrame, SparkSession

from slipbook.catalog import job
from slipbook.functions import slips
from slipbook.plans.entries import read_entries
from slipbook.plans.reports import portfolio
from slipbook.sources.tables import read_table


@job
def requested_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry names requested in the control list."""
    return read_entries(spark, data_dir)


@job
def reportable_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out slips with an excluded or null status."""
    return read_table(spark, data_dir, "boleto").where(slips.is_reportable())


@job
def open_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slips awaiting payment."""
    return read_table(spark, data_dir, "boleto").where(slips.is_open())


@job
def settled_or_open_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled and open slips, the two statuses included in the slip detail report."""
    return read_table(spark, data_dir, "boleto").where(slips.is_settled_or_open())


@job
def units_with_open_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed units of listed condominiums that have at least one open slip."""
    units = portfolio.read_unit_metrics(spark, data_dir, oldest_month=True)
    return portfolio.delinquent_units(units)
