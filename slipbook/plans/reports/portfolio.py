"""The three portfolio reports: condominium summary, delinquent units and KPIs.

These reports count a slip once per join match with its unit, so a slip with three account lines
counts three times. The full join is never materialized: metrics are aggregated by slip number and
then by unit, and weighted by the duplicate count at each join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import (
    format_currency,
    format_percent,
    coalesce_zero,
    percent,
    total,
)
from slipbook.functions.names import ignoring_case
from slipbook.functions.slips import (
    excess_amount,
    is_open,
    is_overpaid,
    is_paid,
    is_reportable,
)
from slipbook.operators.joins import count_distinct_rows, join_lookup
from slipbook.operators.ordering import with_rank
from slipbook.plans.entries import get_listed_condominiums, read_entries
from slipbook.plans.ledger import named_slips, get_named_units
from slipbook.schemas import SLIP_NUMBER, UNIT_KEY
from slipbook.sources.tables import BillingTables, read_billing

NAMED_UNIT_KEY = ["condominio", "unidade"]

# Metrics that are additive across slips, account lines and units.
METRIC_COLUMNS = (
    "boletos",
    "boletos_pagos",
    "boletos_em_aberto",
    "valor_total_pago",
    "valor_total_em_aberto",
    "total_juros_recebidos",
)

# The billing month of an open slip. It stays a grouping key until the row count is small, because
# Spark falls back to sort-based aggregation for the minimum of a string column.
OLDEST_OPEN_MONTH = "mes_mais_antigo"


def compute_slip_metrics(slips: DataFrame) -> DataFrame:
    """Filter to reportable slips and add the `METRIC_COLUMNS` and `OLDEST_OPEN_MONTH`.

    Interest is the amount paid above the billed amount; underpayments do not offset it.
    """
    return slips.where(is_reportable()).withColumns(
        {
            "boletos": F.lit(1),
            "boletos_pagos": is_paid().cast("int"),
            "boletos_em_aberto": is_open().cast("int"),
            "valor_total_pago": F.when(is_paid(), F.col("valorpagamento")),
            "valor_total_em_aberto": F.when(is_open(), F.col("valor")),
            "total_juros_recebidos": F.when(is_paid() & is_overpaid(), excess_amount()),
            OLDEST_OPEN_MONTH: F.when(is_open(), F.col("mesreferencia")),
        }
    )


def aggregate_metrics(metrics: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate metrics to one row per group. An amount is null if all of its inputs are null."""
    agg_funcs = {**dict.fromkeys(METRIC_COLUMNS, F.sum), OLDEST_OPEN_MONTH: F.min}
    agg_columns = [
        name for name in metrics.columns if name in agg_funcs and name not in group_keys
    ]
    return metrics.groupBy(*group_keys).agg(
        *(agg_funcs[name](name).alias(name) for name in agg_columns)
    )


def scale_metrics(metrics: DataFrame, weight_column: str) -> DataFrame:
    """Multiply the `METRIC_COLUMNS` by `weight_column`; -1 retracts a row from a sum."""
    return metrics.withColumns(
        {name: F.col(name) * F.col(weight_column) for name in METRIC_COLUMNS}
    )


def aggregate_metrics_by_unit(
    slips: DataFrame, lines: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate metrics by billed (`idcond`, `numloja`), counting a slip once per account line."""
    return aggregate_line_metrics(slips, count_distinct_rows(lines), also_by)


def aggregate_line_metrics(
    slips: DataFrame, lines: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Join slip metrics to `lines` on slip number and aggregate by the other line columns.

    Metrics are weighted by the lines' `copies` column, as produced by `count_distinct_rows`.
    """
    metrics = compute_slip_metrics(slips).select(*also_by, SLIP_NUMBER, *METRIC_COLUMNS)
    per_slip_number = aggregate_metrics(metrics, [*also_by, SLIP_NUMBER])
    per_line = scale_metrics(join_lookup(lines, per_slip_number, SLIP_NUMBER), "copies")
    return aggregate_metrics(
        per_line, [*also_by, *lines.drop(SLIP_NUMBER, "copies").columns]
    )


def regroup_by_condominium_name(
    metrics: DataFrame, units: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Regroup unit metrics by the condominium names in `get_named_units`, weighted by `copies`."""
    joined = metrics.join(units, UNIT_KEY).withColumnRenamed("numloja", "unidade")
    return aggregate_metrics(
        scale_metrics(joined, "copies"), [*also_by, *NAMED_UNIT_KEY]
    )


def get_listed_units(
    billing: BillingTables, entries: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Run `get_named_units` for the condominiums whose full name matches an entry."""
    listed_condominiums = get_listed_condominiums(
        billing.condominiums, entries, ignore_case
    )
    return get_named_units(billing.units, listed_condominiums)


def compute_unit_metrics(
    billing: BillingTables,
    entries: DataFrame,
    ignore_case: bool = False,
    dedupe_slips: bool = False,
    oldest_month: bool = False,
) -> DataFrame:
    """Compute metrics by listed condominium name and unit number.

    With `dedupe_slips`, a slip counts once per unit, as it does in the slip detail. Set
    `oldest_month` to include the oldest open month, which debtor lists require.
    """
    listed_condominiums = get_listed_condominiums(
        billing.condominiums, entries, ignore_case
    )
    if dedupe_slips:
        return _aggregate_named_slips(
            compute_slip_metrics(named_slips(billing, listed_condominiums)),
            oldest_month,
        )
    metrics = aggregate_metrics_by_unit(
        billing.slips, billing.lines, [OLDEST_OPEN_MONTH] if oldest_month else []
    )
    return regroup_by_condominium_name(
        metrics, get_named_units(billing.units, listed_condominiums)
    )


def compute_unit_metrics_from_entry_slips(entry_slips: DataFrame) -> DataFrame:
    """Like `compute_unit_metrics`, but reuse the rows already joined for the per-entry reports."""
    exact_matches = entry_slips.where(F.col("condominio") == F.col("entrada"))
    return _aggregate_named_slips(
        scale_metrics(compute_slip_metrics(exact_matches), "copies"), oldest_month=True
    )


def _aggregate_named_slips(metrics: DataFrame, oldest_month: bool) -> DataFrame:
    if oldest_month:
        return aggregate_metrics(
            aggregate_metrics(metrics, [*NAMED_UNIT_KEY, OLDEST_OPEN_MONTH]),
            NAMED_UNIT_KEY,
        )
    return aggregate_metrics(metrics.drop(OLDEST_OPEN_MONTH), NAMED_UNIT_KEY)


def compute_open_unit_metrics(billing: BillingTables, entries: DataFrame) -> DataFrame:
    """Like `compute_unit_metrics`, but use only open slips, which is enough for debtor lists."""
    open_slips = billing.slips.where(is_open())
    metrics = aggregate_metrics_by_unit(open_slips, billing.lines, [OLDEST_OPEN_MONTH])
    return regroup_by_condominium_name(metrics, get_listed_units(billing, entries))


def compute_condominium_totals(unit_metrics: DataFrame) -> DataFrame:
    """Roll up unit metrics by condominium name. Units that were never billed are not counted."""
    return unit_metrics.groupBy("condominio").agg(
        F.count("*").alias("total_unidades"),
        F.count_if(F.col("boletos_em_aberto") > 0).alias("unidades_inadimplentes"),
        F.sum("boletos_pagos").alias("boletos_pagos"),
        F.sum("boletos_em_aberto").alias("boletos_em_aberto"),
        total("valor_total_pago").alias("valor_total_pago"),
        total("valor_total_em_aberto").alias("valor_total_em_aberto"),
        total("total_juros_recebidos").alias("total_juros_recebidos"),
    )


def condominium_summary(unit_metrics: DataFrame) -> DataFrame:
    """Compute condominium totals and add the percentage of units that are delinquent."""
    delinquency_rate = percent("unidades_inadimplentes", "total_unidades")
    return compute_condominium_totals(unit_metrics).withColumn(
        "perc_inadimplencia", delinquency_rate
    )


def get_unit_arrears(unit_metrics: DataFrame) -> DataFrame:
    """Return each unit's arrears. The oldest month is the string minimum, regardless of format."""
    return unit_metrics.select(
        *NAMED_UNIT_KEY,
        F.col("boletos_em_aberto").alias("meses_em_aberto"),
        coalesce_zero("valor_total_em_aberto").alias("valor_em_aberto"),
        "mes_mais_antigo",
    )


def delinquent_units(unit_metrics: DataFrame) -> DataFrame:
    """Return the arrears of units with at least one open slip."""
    return get_unit_arrears(unit_metrics).where(F.col("meses_em_aberto") > 0)


def condominium_sort_order() -> list[Column]:
    """Return the sort order for the condominium summary: largest open amount first."""
    return [F.desc("valor_total_em_aberto"), F.asc("condominio")]


def debtor_sort_order() -> list[Column]:
    """Return the sort order for delinquent units: condominium, then largest open amount first."""
    return [F.asc("condominio"), F.desc("valor_em_aberto"), F.asc("unidade")]


def compute_portfolio_totals(summary: DataFrame) -> DataFrame:
    """Aggregate the condominium summary to a single row, with zeros if the input is empty."""
    count_columns = ("total_unidades", "unidades_inadimplentes")
    amount_columns = (
        "valor_total_em_aberto",
        "valor_total_pago",
        "total_juros_recebidos",
    )
    return summary.agg(
        F.count("*").alias("total_condominios"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        *(total(name).alias(name) for name in amount_columns),
    )


def build_headline_metrics(summary: DataFrame) -> DataFrame:
    """Return the seven portfolio KPIs as numbered rows with a label and formatted value."""
    # Labels and order match the first sheet of the portfolio workbook.
    metrics = {
        "Total de Condomínios": F.col("total_condominios"),
        "Total de Unidades": F.col("total_unidades"),
        "Unidades Inadimplentes": F.col("unidades_inadimplentes"),
        "Taxa de Inadimplência": format_percent(
            "unidades_inadimplentes", "total_unidades"
        ),
        "Valor Total em Aberto": format_currency("valor_total_em_aberto"),
        "Valor Total Pago": format_currency("valor_total_pago"),
        "Total Juros Recebidos": format_currency("total_juros_recebidos"),
    }
    return _unpivot_metrics(compute_portfolio_totals(summary), metrics)


def _unpivot_metrics(totals: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Unpivot a row of totals into one numbered row per metric, with its label and string value."""
    metric_structs = [
        F.struct(
            F.lit(position).alias("ordem"),
            F.lit(label).alias("metrica"),
            value.cast("string").alias("valor"),
        )
        for position, (label, value) in enumerate(metrics.items(), start=1)
    ]
    return totals.select(F.inline(F.array(*metric_structs)))


def read_unit_metrics(spark: SparkSession, data_dir: str, **options: bool) -> DataFrame:
    """Run `compute_unit_metrics` on the tables in `data_dir`."""
    return compute_unit_metrics(
        read_billing(spark, data_dir), read_entries(spark, data_dir), **options
    )


def read_condominium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `condominium_summary` from the tables in `data_dir`."""
    return condominium_summary(read_unit_metrics(spark, data_dir))


def read_delinquent_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `delinquent_units` from the tables in `data_dir`."""
    billing = read_billing(spark, data_dir)
    entries = read_entries(spark, data_dir)
    return delinquent_units(compute_open_unit_metrics(billing, entries))


@job
def report_condominium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collections and delinquency for each listed condominium, ranked by open amount."""
    summary = read_condominium_summary(spark, data_dir)
    return with_rank(summary, "posicao", [], [-F.col("valor_total_em_aberto")])


@job
def report_delinquent_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units with open slips, ranked by open amount within each listed condominium."""
    debtors = read_delinquent_units(spark, data_dir)
    return with_rank(debtors, "posicao", ["condominio"], [-F.col("valor_em_aberto")])


@job
def report_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seven KPIs for the listed condominiums, formatted for display."""
    return build_headline_metrics(
        compute_condominium_totals(read_unit_metrics(spark, data_dir))
    )


@job
def condominium_summary_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute condominium totals, counting a slip once per unit rather than per account line."""
    return compute_condominium_totals(
        read_unit_metrics(spark, data_dir, dedupe_slips=True)
    )


@job
def condominium_summary_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute condominium totals, ignoring case and trailing spaces to match and group names."""
    billing = read_billing(spark, data_dir)
    normalized_condominiums = billing.condominiums.withColumn(
        "resumo", ignoring_case("resumo")
    )
    normalized_billing = replace(billing, condominiums=normalized_condominiums)
    return compute_condominium_totals(
        compute_unit_metrics(
            normalized_billing, read_entries(spark, data_dir), ignore_case=True
        )
    )
