"""Audits of slips excluded from the reports, merged units, and differences in report totals."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import coalesce_zero, total
from slipbook.functions.slips import is_open, is_reportable, is_settled_or_open
from slipbook.operators.joins import join_lookup
from slipbook.plans.entries import match_condominiums_to_entries, read_entries
from slipbook.plans.ledger import filter_to_registered_units
from slipbook.plans.reports.per_entry import get_entry_slips
from slipbook.schemas import SLIP_NUMBER, UNIT_KEY
from slipbook.sources.tables import BillingTables, read_billing

# Exclusion reasons, indexed by the maximum number of checks passed by a slip's account lines.
LINE_EXCLUSION_REASONS = ["sem_conta", "sem_condominio", "sem_loja", "fora_da_lista"]


def count_slips_by_exclusion_reason(
    billing: BillingTables, entries: DataFrame
) -> DataFrame:
    """Count all slips by the first reason, if any, that excludes them from the slip detail."""
    reason = F.coalesce(
        F.when(~F.coalesce(is_reportable(), F.lit(False)), "situacao_excluida"),
        F.get(F.lit(LINE_EXCLUSION_REASONS), F.zeroifnull("steps")),
        F.when(is_settled_or_open(), "no_relatorio").otherwise("nem_pago_nem_aberto"),
    )
    return (
        join_lookup(
            billing.slips, _count_checks_passed(billing, entries), SLIP_NUMBER, "left"
        )
        .groupBy(reason.alias("motivo"))
        .agg(
            F.count("*").alias("boletos"),
            total("valor").alias("valor"),
            total("valor", where=is_open()).alias("valor_em_aberto"),
        )
    )


def _count_checks_passed(billing: BillingTables, entries: DataFrame) -> DataFrame:
    """Return the maximum number of checks passed by any account line of each slip number.

    The checks follow the order of `LINE_EXCLUSION_REASONS`.
    """
    listed = match_condominiums_to_entries(billing.condominiums, entries).select(
        "idcond", F.lit(True)
    )
    condominiums = (
        billing.condominiums.select("idcond", F.lit(False).alias("is_listed"))
        .union(listed)
        .groupBy("idcond")
        .agg(F.bool_or("is_listed").alias("is_listed"))
    )
    units = billing.units.distinct().withColumn("has_unit", F.lit(True))
    lines = join_lookup(billing.lines, condominiums, "idcond", "left")
    checks_passed = (
        F.when(F.col("is_listed").isNull(), 1)
        .when(F.col("has_unit").isNull(), 2)
        .when(~F.col("is_listed"), 3)
        .otherwise(4)
    )
    return (
        join_lookup(lines, units, UNIT_KEY, "left")
        .groupBy(SLIP_NUMBER)
        .agg(F.max(checks_passed).alias("steps"))
    )


def reconcile_open_amounts(billing: BillingTables, entries: DataFrame) -> DataFrame:
    """Reconcile each entry's open amount in the portfolio with the amount in its own workbook.

    The portfolio counts a slip once per account line (`repeticoes`), and the entry's workbook also
    includes condominiums with longer names that contain the entry (`outros_condominios`).
    """
    open_slips = billing.slips.where(is_open())
    open_slip_numbers = open_slips.select(SLIP_NUMBER).distinct()
    open_lines = join_lookup(billing.lines, open_slip_numbers, SLIP_NUMBER, "left_semi")
    is_exact_match = F.col("condominio") == F.col("entrada")
    amounts = {
        "aberto_consolidado": F.when(is_exact_match, F.col("valor") * F.col("copies")),
        "repeticoes": F.when(is_exact_match, F.col("valor") * (F.col("copies") - 1)),
        "outros_condominios": F.when(~is_exact_match, F.col("valor")),
        "aberto_detalhado": F.col("valor"),
    }
    totals = (
        get_entry_slips(replace(billing, slips=open_slips, lines=open_lines), entries)
        .groupBy("entrada")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )
    return entries.join(totals, "entrada", "left").withColumns(
        {n: coalesce_zero(n) for n in amounts}
    )


def find_merged_units(billing: BillingTables, entries: DataFrame) -> DataFrame:
    """Find unit summary rows that combine units from multiple condominiums.

    `cobranca_indevida` flags rows that combine a fully paid unit with a delinquent one.
    """
    reported_slips = (
        billing.slips.where(is_reportable() & is_settled_or_open())
        .groupBy(SLIP_NUMBER)
        .agg(F.bool_or(is_open()).alias("owes"))
    )
    units = (
        join_lookup(billing.lines.distinct(), reported_slips, SLIP_NUMBER)
        .groupBy(*UNIT_KEY)
        .agg(F.bool_or("owes").alias("owes"))
    )
    matches = match_condominiums_to_entries(billing.condominiums, entries).select(
        "entrada", "idcond"
    )
    return (
        filter_to_registered_units(units, billing)
        .join(matches.distinct(), "idcond")
        .groupBy("entrada", F.col("numloja").alias("unidade"))
        .agg(F.count("*").alias("condominios"), F.count_if("owes").alias("com_debito"))
        .where(F.col("condominios") > 1)
        .withColumn(
            "cobranca_indevida",
            F.col("com_debito").between(1, F.col("condominios") - 1),
        )
    )


@job
def audit_dropped_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the slip count and open amount excluded from the slip detail, by reason."""
    return count_slips_by_exclusion_reason(
        read_billing(spark, data_dir), read_entries(spark, data_dir)
    )


@job
def reconcile_detail_with_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each entry's open amount between the portfolio workbook and its own workbook."""
    return reconcile_open_amounts(
        read_billing(spark, data_dir), read_entries(spark, data_dir)
    )


@job
def audit_merged_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit summary rows that merge same-numbered units from different condominiums."""
    return find_merged_units(
        read_billing(spark, data_dir), read_entries(spark, data_dir)
    )
