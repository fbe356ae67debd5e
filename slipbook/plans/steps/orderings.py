"""Jobs that return the reports in workbook sort order."""

from pyspark.sql import DataFrame, SparkSession

from slipbook.catalog import job
from slipbook.plans.reports import per_entry, portfolio
from slipbook.schemas import SLIP_NUMBER


@job
def sorted_slip_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the slip detail by entry, unit, due date and slip number."""
    detail = per_entry.slip_detail(per_entry.read_entry_slips(spark, data_dir))
    sorted_detail = detail.orderBy(
        "entrada", *per_entry.DETAIL_SORT_COLUMNS, SLIP_NUMBER
    )
    return per_entry.with_formatted_dates(sorted_detail)


@job
def sorted_unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the unit summary by entry and unit."""
    return per_entry.read_unit_summary(spark, data_dir).orderBy("entrada", "unidade")


@job
def sorted_condominiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the condominium summary by open amount descending."""
    summary = portfolio.read_condominium_summary(spark, data_dir)
    return summary.orderBy(*portfolio.condominium_sort_order())


@job
def sorted_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort delinquent units by condominium, then by open amount descending."""
    return portfolio.read_delinquent_units(spark, data_dir).orderBy(
        *portfolio.debtor_sort_order()
    )
