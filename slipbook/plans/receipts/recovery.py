"""Recovery rates and time to payment for late slips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.dates import month_index, month_start
from slipbook.functions.money import safe_divide, total
from slipbook.functions.slips import days_past_due, due_month, is_late, payment_delay
from slipbook.plans.ledger import read_ledger


def compute_recovery_by_cohort(
    ledger: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Compute each due-month cohort's late amount and cumulative recovery at each month end.

    Only months that ended before `as_of` are included.
    """
    current_month = month_start(as_of)
    months_to_payment = month_index("datapagamento") - month_index("datavencimento")
    return (
        ledger.where(is_late(current_month) & (F.col("valor") > 0))
        .groupBy(due_month().alias("coorte"), months_to_payment.alias("paid_at"))
        .agg(F.sum("valor").alias("valor"))
        .withColumn("idade", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .where(F.add_months("coorte", "idade") < current_month)
        .groupBy("coorte", "idade")
        .agg(
            total("valor").alias("valor_atrasado"),
            total("valor", where=F.col("paid_at") <= F.col("idade")).alias(
                "recuperado"
            ),
        )
        .withColumn("taxa", safe_divide("recuperado", "valor_atrasado"))
    )


def compute_survival_curve(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier probability that a late slip is still unpaid, by days past due.

    Slips unpaid on `as_of` are right-censored at that date. The unpartitioned windows process one
    row per duration, so their size is bounded by the date range regardless of ledger size.
    """
    paid_by_cutoff = F.coalesce(F.col("datapagamento") <= as_of, F.lit(False))
    duration_days = F.when(paid_by_cutoff, payment_delay()).otherwise(
        days_past_due(as_of)
    )
    at_risk = F.sum(F.col("pagos") + F.col("censurados")).over(
        Window.orderBy(F.desc("dias"))
    )
    survival = F.product(1 - F.col("pagos") / F.col("em_risco")).over(
        Window.orderBy("dias")
    )
    return (
        ledger.where(is_late(as_of))
        .groupBy(duration_days.alias("dias"))
        .agg(
            F.count_if(paid_by_cutoff).alias("pagos"),
            F.count_if(~paid_by_cutoff).alias("censurados"),
        )
        .select("dias", at_risk.alias("em_risco"), "pagos", "censurados")
        .withColumn("sobrevivencia", survival)
    )


@job
def recovery_cohorts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Compute the cumulative recovery rate of late amounts by due month and months elapsed."""
    return compute_recovery_by_cohort(read_ledger(spark, data_dir), as_of, months)


@job
def time_to_payment_curve(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a late slip is unpaid after N days, censoring open slips."""
    return compute_survival_curve(read_ledger(spark, data_dir), as_of)
