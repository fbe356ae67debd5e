"""Joins from slips to units and from entries to condominiums.

As in the reports, duplicate rows are collapsed. `copies` holds the number of rows that a regular
join would produce.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.operators.joins import (
    count_distinct_rows,
    join_counted,
    clear_partitioning,
)
from slipbook.plans import entries
from slipbook.plans.reports.per_entry import read_unit_summary
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER, UNIT_KEY
from slipbook.sources.tables import read_table


@job
def slips_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join slips to their account lines, dropping unmatched slips."""
    slips = read_table(spark, data_dir, "boleto")
    lines = read_table(spark, data_dir, "contas")
    return join_counted(
        count_distinct_rows(slips), count_distinct_rows(lines), SLIP_NUMBER
    )


@job
def slips_with_condominiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join `slips_with_lines` to condominium names, dropping rows with unknown condominiums."""
    condominiums = entries.deduplicate_condominiums(
        read_table(spark, data_dir, "condominios")
    )
    return join_counted(slips_with_lines(spark, data_dir), condominiums, "idcond")


@job
def slips_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join `slips_with_condominiums` to units, dropping rows with unregistered units."""
    units = clear_partitioning(
        count_distinct_rows(read_table(spark, data_dir, "lojas"))
    )
    return join_counted(slips_with_condominiums(spark, data_dir), units, UNIT_KEY)


@job
def joined_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully joined rows with the column names used in the reports."""
    unit = F.col("numloja").alias("unidade")
    return slips_with_units(spark, data_dir).select(
        "condominio", unit, *SLIP_COLUMNS, "copies"
    )


@job
def condominiums_named_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return condominiums whose name exactly matches an entry, for the portfolio reports."""
    condominiums = read_table(spark, data_dir, "condominios")
    return entries.get_listed_condominiums(
        condominiums, entries.read_entries(spark, data_dir)
    )


@job
def condominiums_containing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry to the condominiums whose name contains it, for the per-entry reports."""
    condominiums = read_table(spark, data_dir, "condominios")
    return entries.match_condominiums_to_entries(
        condominiums, entries.read_entries(spark, data_dir)
    )


@job
def units_with_open_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's slip count and open amount, which is zero for fully paid units."""
    summary = read_unit_summary(spark, data_dir)
    return summary.select("entrada", "unidade", "total_boletos", "valor_em_aberto")
