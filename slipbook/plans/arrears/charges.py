"""Payoff amounts including fines and interest. The reports show only the original amounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.dates import VALID_DATE_RANGE
from slipbook.functions.money import total
from slipbook.functions.slips import days_past_due
from slipbook.operators.joins import clear_partitioning
from slipbook.plans.ledger import read_open_ledger
from slipbook.schemas import RATE, UNIT_KEY
from slipbook.sources.tables import read_table

DAYS_PER_MONTH = 30


def with_agreed_rates(slips: DataFrame, agreements: DataFrame) -> DataFrame:
    """Add the condominium's `taxa_multa` and `taxa_juros` in effect on each slip's due date.

    If agreements share an effective date, the last one entered is used. Rates are null when no
    agreement applies.
    """
    latest_rates = F.max_by(F.struct("taxa_multa", "taxa_juros"), "termo")
    superseded_on = F.lead("vigente_desde").over(
        Window.partitionBy("id").orderBy("vigente_desde")
    )
    rate_periods = (
        agreements.groupBy(F.col("idcond").alias("id"), "vigente_desde")
        .agg(latest_rates.alias("rates"))
        .withColumn("until", superseded_on)
    )
    due_date = F.col("datavencimento")
    valid_to = F.col("until")
    is_effective = (due_date >= F.col("vigente_desde")) & (
        valid_to.isNull() | (due_date < valid_to)
    )
    joined = slips.join(
        clear_partitioning(rate_periods),
        (F.col("idcond") == F.col("id")) & is_effective,
        "left",
    )
    return joined.select(*slips.columns, "rates.*")


def compute_payoff_amounts(
    open_ledger: DataFrame, as_of: date, fine_percent: float, monthly_percent: float
) -> DataFrame:
    """Compute each unit's overdue principal, fines and simple interest accrued daily.

    `open_ledger` must have the columns added by `with_agreed_rates`. Missing rates default to
    `fine_percent` and `monthly_percent`, and those slips are counted in `sem_acordo`. Charges are
    rounded to cents per slip. Slips without a positive amount are excluded. Slips with a due date
    outside `VALID_DATE_RANGE` accrue no interest and are counted in `a_conferir` for manual review.
    """
    amount = F.col("valor")
    days = days_past_due(as_of).cast("decimal(7,0)")
    has_valid_due_date = F.col("datavencimento").between(*VALID_DATE_RANGE)
    fine = F.round(amount * _rate_or_default("taxa_multa", fine_percent), 2)
    interest = F.round(
        amount
        * _rate_or_default("taxa_juros", monthly_percent)
        * days
        / DAYS_PER_MONTH,
        2,
    )
    return (
        open_ledger.where((F.col("datavencimento") < as_of) & (amount > 0))
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("boletos"),
            F.count_if(~has_valid_due_date).alias("a_conferir"),
            F.count_if(F.isnull("taxa_multa") | F.isnull("taxa_juros")).alias(
                "sem_acordo"
            ),
            total(amount).alias("principal"),
            total(fine).alias("multa"),
            total(interest, where=has_valid_due_date).alias("juros"),
        )
        .withColumn("total", F.col("principal") + F.col("multa") + F.col("juros"))
    )


def _rate_or_default(rate_col: str, default_percent: float) -> Column:
    return F.coalesce(rate_col, F.lit(default_percent / 100).cast(RATE))


@job
def accrue_late_charges(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    fine_percent: float = 2.0,
    monthly_percent: float = 1.0,
) -> DataFrame:
    """Compute each debtor's balance with agreed fines and interest, for collection letters."""
    agreements = read_table(spark, data_dir, "encargos")
    ledger_with_rates = with_agreed_rates(read_open_ledger(spark, data_dir), agreements)
    return compute_payoff_amounts(
        ledger_with_rates, as_of, fine_percent, monthly_percent
    )
