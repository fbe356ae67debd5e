"""The two reports generated for each control entry: slip detail and unit summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions import slips
from slipbook.functions.dates import format_date
from slipbook.functions.money import total
from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import with_rank
from slipbook.plans.entries import (
    MatchMode,
    match_condominiums_to_entries,
    read_entries,
)
from slipbook.plans.ledger import named_slips
from slipbook.scratch import Materializer
from slipbook.sources.tables import BillingTables, read_billing, read_table

DETAIL_COLUMNS = [
    "entrada",
    "condominio",
    "unidade",
    "mesreferencia",
    "datavencimento",
    "datapagamento",
    "nossonumcnab",
    "valor",
    "valorpagamento",
]
DETAIL_SORT_COLUMNS = ["unidade", "datavencimento"]


def get_entry_slips(
    billing: BillingTables,
    entries: DataFrame,
    match: MatchMode = "contains",
    ignore_case: bool = False,
) -> DataFrame:
    """Return the `named_slips` of each entry, from which all five reports can be derived."""
    matched_condominiums = match_condominiums_to_entries(
        billing.condominiums, entries, match, ignore_case
    )
    return named_slips(billing, matched_condominiums)


def slip_detail(entry_slips: DataFrame) -> DataFrame:
    """Filter `entry_slips` to settled or open slips and classify them, leaving dates unformatted.

    Slips that differ only in status code remain separate rows, even if they look like duplicates.
    """
    return _with_labels(_select_detail_rows(entry_slips))


def build_ranked_slip_detail(
    billing: BillingTables,
    entries: DataFrame,
    match: MatchMode = "contains",
    ignore_case: bool = False,
    store: Materializer | None = None,
) -> DataFrame:
    """Build the formatted `slip_detail`, ranked (`posicao`) by unit and due date within each entry.

    Account line counts identify entries too large for one task up front. If there are any, `store`
    materializes the join so it is not computed separately for those entries and the rest. Rows are
    ranked before they are labelled to keep the labels out of the shuffle.
    """
    matched_condominiums = match_condominiums_to_entries(
        billing.condominiums, entries, match, ignore_case
    )
    line_counts = join_lookup(
        matched_condominiums, billing.lines.groupBy("idcond").count(), "idcond"
    )
    detail = _select_detail_rows(named_slips(billing, matched_condominiums))
    ranked = _with_labels(
        with_rank(
            detail, "posicao", ["entrada"], DETAIL_SORT_COLUMNS, line_counts, store
        )
    )
    return with_formatted_dates(
        ranked.select(*ranked.drop("posicao").columns, "posicao")
    )


def _select_detail_rows(df: DataFrame) -> DataFrame:
    return df.where(slips.is_settled_or_open()).select(*DETAIL_COLUMNS, "situacao")


def _with_labels(df: DataFrame) -> DataFrame:
    return df.withColumns(slips.slip_labels()).drop("situacao")


def with_formatted_dates(detail: DataFrame) -> DataFrame:
    """Format due and payment dates as strings. Sort first: the strings do not sort by date."""
    date_columns = ("datavencimento", "datapagamento")
    return detail.withColumns({name: format_date(name) for name in date_columns})


def unit_summary(detail: DataFrame) -> DataFrame:
    """Summarize payment history, open amount and delinquency status by entry and unit number.

    The `meses_*` columns count slips, not months, and `pagos_em_dia` counts slips paid with the
    exact amount, regardless of payment date.
    """
    is_open = F.col("status") == slips.STATUS_OPEN
    interest = total("difvalor", where=F.col("difvalor") > 0)
    return (
        detail.groupBy("entrada", "unidade")
        .agg(
            F.count("nossonumcnab").alias("total_boletos"),
            F.count_if(is_open).alias("meses_em_aberto"),
            F.count_if(F.col("status") == slips.STATUS_SETTLED).alias("meses_pagos"),
            F.count_if(F.col("tipodif") == slips.KIND_EXACT).alias("pagos_em_dia"),
            F.count_if(F.col("tipodif") == slips.KIND_OVERPAID).alias(
                "pagos_com_juros"
            ),
            interest.cast("decimal(38,2)").alias("total_juros_pagos"),
            total("valor", where=is_open).alias("valor_em_aberto"),
        )
        .withColumn("status_unidade", slips.unit_standing(F.col("meses_em_aberto")))
    )


def compute_entry_totals(entries: DataFrame, summary: DataFrame) -> DataFrame:
    """Add each entry's slip count, unit counts (all, good standing, delinquent) and open amount."""
    aggregations = {
        "registros": F.sum("total_boletos"),
        "unidades": F.count("*"),
        "adimplentes": F.count_if(F.col("status_unidade") == slips.GOOD_STANDING),
        "inadimplentes": F.count_if(F.col("status_unidade") == slips.DELINQUENT),
        "valor_em_aberto": total("valor_em_aberto"),
    }
    totals = summary.groupBy("entrada").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return entries.join(totals, "entrada", "left").fillna(0, list(aggregations))


def read_entry_slips(
    spark: SparkSession,
    data_dir: str,
    match: MatchMode = "contains",
    ignore_case: bool = False,
) -> DataFrame:
    """Run `get_entry_slips` on the tables in `data_dir`."""
    billing = read_billing(spark, data_dir)
    entries = read_entries(spark, data_dir)
    return get_entry_slips(billing, entries, match, ignore_case)


def read_unit_summary(
    spark: SparkSession,
    data_dir: str,
    match: MatchMode = "contains",
    ignore_case: bool = False,
) -> DataFrame:
    """Build the `unit_summary` from the tables in `data_dir`."""
    return unit_summary(
        slip_detail(read_entry_slips(spark, data_dir, match, ignore_case))
    )


@job
def report_slip_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    match: MatchMode = "contains",
    ignore_case: bool = False
) -> DataFrame:
    """Report each entry's settled and open slips, ranked by unit and due date."""
    billing = read_billing(spark, data_dir)
    entries = read_entries(spark, data_dir)
    return build_ranked_slip_detail(billing, entries, match, ignore_case)


@job
def report_unit_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    match: MatchMode = "contains",
    ignore_case: bool = False
) -> DataFrame:
    """Report the payment history, open amount and status of each entry's units, ranked by unit."""
    summary = read_unit_summary(spark, data_dir, match, ignore_case)
    return with_rank(summary, "posicao", ["entrada"], ["unidade"])


@job
def unit_summary_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit summary by exact name match, keeping the units of "X" and "X II" separate."""
    return read_unit_summary(spark, data_dir, match="exact")


@job
def classify_all_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three label columns to every raw slip, including those excluded from reports."""
    return read_table(spark, data_dir, "boleto").withColumns(slips.slip_labels())
