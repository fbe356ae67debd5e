"""Link withdrawn slips to their replacements.

A slip with an excluded status is filtered out of every report, and its replacement makes the debt
look new. The database records no link between the two, so it is inferred: a replacement is the
next slip for the same unit and billing month with a similar amount. Slips from the extract are
ordered first, by due date, followed by those from the change log in insertion order.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.dates import VALID_DATE_RANGE, parse_billing_month
from slipbook.functions.slips import due_month, is_open, is_paid, is_reportable
from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import with_running_sums
from slipbook.plans.changes.merge import apply_changes
from slipbook.plans.ledger import join_units_for_subset, join_units
from slipbook.schemas import SLIP_NUMBER, UNIT_KEY
from slipbook.scratch import materialize
from slipbook.sources.tables import BillingTables, read_billing, read_table

# Amounts are compared in logarithmic buckets 1% wide, which gives a few thousand buckets in total.
AMOUNT_STEP = 1.01

_UNIT_MONTH_KEY = [*UNIT_KEY, "mes"]
_PRE_LOG_SENTINEL = -(1 << 62)


def find_replacement_chains(
    billing: BillingTables, changes: DataFrame, as_of: date, max_markup: float
) -> DataFrame:
    """Return the first slip, last slip and age of each debt that began with a withdrawn slip.

    A slip is withdrawn if it has an excluded status and no payment, and only a reportable slip can
    be its final replacement. Ages are measured up to the payment date or, if unpaid, the later of
    `as_of` and the last change. `idade_original` starts at the debt's earliest due date, and
    `idade_aparente` at the due date that the reports would show.
    """
    current_slips = apply_changes(billing.slips, changes).dropna(subset="situacao")
    slips = materialize(_filter_to_withdrawal_months(current_slips, billing))
    issue_details = _get_issue_details(
        billing.slips, changes, slips.select(SLIP_NUMBER).distinct()
    )
    charges = join_lookup(
        _with_charge_id(slips, max_markup), issue_details, SLIP_NUMBER
    )
    last_change_date = changes.agg(F.max("alterado_em").cast("date")).scalar()
    return _summarize_chains(
        _build_chains(charges), F.greatest(F.lit(as_of), last_change_date)
    )


def _is_withdrawn() -> Column:
    return ~is_reportable() & ~is_paid()


def _filter_to_withdrawal_months(slips: DataFrame, billing: BillingTables) -> DataFrame:
    """Return withdrawn slips and the reportable slips that share their unit and month (`mes`).

    Withdrawn slips with a null month are also kept, although they cannot match a replacement.
    """
    month = F.coalesce(parse_billing_month(F.col("mesreferencia")), due_month())
    slips = slips.withColumn("mes", month)
    withdrawn = materialize(
        join_units_for_subset(slips.where(_is_withdrawn()), billing)
    )
    affected_keys = withdrawn.select(*_UNIT_MONTH_KEY).distinct()
    reportable = join_units(slips.where(is_reportable()), billing)
    return withdrawn.unionByName(
        join_lookup(reportable, affected_keys, _UNIT_MONTH_KEY, "left_semi")
    )


def _get_issue_details(
    slips: DataFrame, changes: DataFrame, slip_numbers: DataFrame
) -> DataFrame:
    """Return the first `seq` (`issued`) and earliest valid due date for each of `slip_numbers`."""
    due_date = F.col("datavencimento").cast("date")
    history = slips.unionByName(changes, allowMissingColumns=True).select(
        SLIP_NUMBER,
        F.coalesce("seq", F.lit(_PRE_LOG_SENTINEL)).alias("seq"),
        F.when(due_date.between(*VALID_DATE_RANGE), due_date).alias("due"),
    )
    return (
        join_lookup(history, slip_numbers, SLIP_NUMBER, "left_semi")
        .groupBy(SLIP_NUMBER)
        .agg(F.min("seq").alias("issued"), F.min("due").alias("first_due"))
    )


def _with_charge_id(slips: DataFrame, max_markup: float) -> DataFrame:
    """Assign an ID to each charge within a unit and month, such as a fee or an extra levy.

    With amounts sorted ascending, a relative gap larger than `max_markup` starts a new charge.
    A slip with a null month is treated as a separate charge.
    """
    amount_bucket = F.floor(
        F.log(AMOUNT_STEP, F.greatest(F.col("valor").cast("double"), F.lit(0.0001)))
    )
    slips = slips.withColumn("step", amount_bucket)
    amount_window = Window.partitionBy(*_UNIT_MONTH_KEY).orderBy("step")
    is_new_charge = F.col("step") - F.lag("step").over(amount_window) > math.log(
        1 + max_markup, AMOUNT_STEP
    )
    charges = (
        slips.select(*_UNIT_MONTH_KEY, "step")
        .distinct()
        .withColumn("apart", is_new_charge)
        .withColumn("charge", F.count_if("apart").over(amount_window))
    )
    joined = join_lookup(slips, charges, [*_UNIT_MONTH_KEY, "step"], "left")
    return joined.withColumn(
        "charge", F.coalesce(F.col("charge").cast("string"), SLIP_NUMBER)
    )


def _build_chains(charges: DataFrame) -> DataFrame:
    """Group withdrawn slips into chains in issue order, ending each at a non-withdrawn slip.

    Slips issued at the same time do not count as replacements for each other.
    """
    charge_key = [*_UNIT_MONTH_KEY, "charge"]
    issue_columns = ["issued", "first_due"]
    detail_columns = [
        "stands",
        SLIP_NUMBER,
        "datavencimento",
        "valor",
        "situacao",
        "datapagamento",
    ]
    order_by = [*issue_columns, -F.col("stands"), *detail_columns]
    slips = charges.withColumn("stands", (~_is_withdrawn()).cast("int"))
    return (
        with_running_sums(slips, {"ended": F.col("stands")}, charge_key, order_by)
        .groupBy(*charge_key, (F.col("ended") - F.col("stands")).alias("chain"))
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.max(F.struct(*order_by)).alias("last"),
            F.min("first_due").alias("vencimento_original"),
            F.count_if(F.col("stands") == 0).alias("retirados"),
            F.count_distinct(F.struct(*issue_columns)).alias("issues"),
        )
        .where(F.col("first.stands") == 0)
    )


def _summarize_chains(chains: DataFrame, as_of: Column) -> DataFrame:
    outcome = (
        F.when(F.col("stands") == 0, "sem_substituto")
        .when(is_paid(), "pago")
        .when(is_open(), "em_aberto")
        .otherwise("outro")
    )
    end_date = F.coalesce("datapagamento", as_of)
    return chains.select("*", "last.*").select(
        *_UNIT_MONTH_KEY,
        F.col("first")[SLIP_NUMBER].alias("boleto_original"),
        F.col(SLIP_NUMBER).alias("boleto_atual"),
        "retirados",
        (F.col("issues") - 1).alias("substituicoes"),
        F.col("first.valor").alias("valor_original"),
        F.col("valor").alias("valor_atual"),
        "vencimento_original",
        F.col("datavencimento").alias("vencimento_atual"),
        outcome.alias("desfecho"),
        F.datediff(end_date, "vencimento_original").alias("idade_original"),
        F.datediff(end_date, "datavencimento").alias("idade_aparente"),
    )


@job
def trace_replaced_slips(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, max_markup: float = 0.2
) -> DataFrame:
    """Trace each withdrawn slip through its replacements to compute the debt's actual age."""
    changes = read_table(spark, data_dir, "boleto_alteracoes")
    return find_replacement_chains(
        read_billing(spark, data_dir), changes, as_of, max_markup
    )
