"""Per-unit account statements: charges, payments and outstanding balances."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import TOTAL_TYPE, total
from slipbook.functions.slips import (
    excess_amount,
    is_open,
    is_overpaid,
    is_paid,
    is_settled_or_open,
    is_underpaid,
    payment_delay,
)
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY

POSTING_COLUMNS = ("cobrado", "juros", "pago")


def build_statements(ledger: DataFrame) -> DataFrame:
    """Compute charges, interest, payments and the running balance per unit and day.

    Any overpayment is charged as interest on the payment date. Postings are aggregated by day
    first, so each unit's window partition is bounded by the date range.
    """
    charge = _posting_struct("datavencimento", cobrado=F.col("valor"))
    payment = _posting_struct(
        "datapagamento",
        juros=F.when(is_overpaid(), excess_amount()),
        pago=F.col("valorpagamento"),
    )
    net_change = F.col("cobrado") + F.col("juros") - F.col("pago")
    running_window = (
        Window.partitionBy(*UNIT_KEY)
        .orderBy("dia")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ledger.where(is_settled_or_open())
        .dropna(subset=["datavencimento", "valor"])
        .select(*UNIT_KEY, F.inline(F.array(charge, payment)))
        .where(F.col("dia").isNotNull())
        .groupBy(*UNIT_KEY, "dia")
        .agg(*(total(name).alias(name) for name in POSTING_COLUMNS))
        .withColumn("saldo", F.sum(net_change).over(running_window))
    )


def _posting_struct(date_column: str, **amounts: Column) -> Column:
    columns = (amounts.get(name, F.lit(None)).alias(name) for name in POSTING_COLUMNS)
    return F.struct(F.col(date_column).alias("dia"), *columns)


def compute_shortfalls(ledger: DataFrame) -> DataFrame:
    """Sum underpayment shortfalls per unit, split by whether payment preceded the due date."""
    underpaid = is_paid() & is_underpaid()
    paid_early = F.coalesce(payment_delay() < 0, F.lit(False))
    shortfall = F.when(underpaid, -excess_amount())
    return (
        ledger.where(underpaid | is_open())
        .groupBy(*UNIT_KEY)
        .agg(
            F.count_if(underpaid).alias("boletos"),
            total(shortfall, where=paid_early).alias("falta_antecipada"),
            total(shortfall, where=~paid_early).alias("falta_restante"),
            F.max(shortfall).cast(TOTAL_TYPE).alias("maior_falta"),
            (F.count_if(is_open()) == 0).alias("consta_adimplente"),
        )
        .where(F.col("boletos") > 0)
    )


@job
def unit_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each unit's daily account statement with a running balance."""
    return build_statements(read_ledger(spark, data_dir))


@job
def underpayment_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shortfalls on settled slips, split into early-payment discounts and the remainder."""
    return compute_shortfalls(read_ledger(spark, data_dir))
