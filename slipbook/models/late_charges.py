"""Separates the late fee from the monthly interest, which the billing database stores combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import safe_divide
from slipbook.functions.slips import is_overpaid, payment_delay
from slipbook.plans.ledger import read_ledger

MAX_DELAY_DAYS = 365
MIN_PAYMENTS = 10


def fit_late_charge_regressions(ledger: DataFrame) -> DataFrame:
    """Fit a linear regression of the paid-to-billed ratio on days late for each condominium.

    `fator_0` is the intercept (one plus the late fee rate); `fator_30` adds a month's interest.
    """
    days_late = payment_delay()
    paid_ratio = safe_divide("valorpagamento", "valor")
    return (
        ledger.where(
            (F.col("valor") > 0) & is_overpaid() & days_late.between(1, MAX_DELAY_DAYS)
        )
        .select("idcond", days_late.alias("days"), paid_ratio.alias("factor"))
        .groupBy("idcond")
        .agg(
            F.count("*").alias("boletos"),
            (F.min("days") < F.max("days")).alias("has_slope"),
            F.regr_intercept("factor", "days").alias("fator_0"),
            F.regr_slope("factor", "days").alias("daily"),
        )
        .where((F.col("boletos") >= MIN_PAYMENTS) & F.col("has_slope"))
        .withColumn("fator_30", F.col("fator_0") + F.col("daily") * 30)
        .drop("has_slope", "daily")
    )


@job
def fit_late_charge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each condominium's effective late fee and monthly interest rate."""
    return fit_late_charge_regressions(read_ledger(spark, data_dir))
