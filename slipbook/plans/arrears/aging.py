"""Aging analysis of open slips by condominium and unit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.dates import month_index, parse_billing_month
from slipbook.functions.money import coalesce_zero, total
from slipbook.functions.slips import days_past_due
from slipbook.plans.ledger import read_open_ledger, aggregate_by_unit_month
from slipbook.schemas import UNIT_KEY

# Inclusive upper bound of each bucket, in days past due.
AGING_BUCKETS = {
    "a_vencer": 0,
    "1_30": 30,
    "31_60": 60,
    "61_90": 90,
    "91_180": 180,
    "181_360": 360,
}
OLDEST_BUCKET = "acima_360"
UNDATED_BUCKET = "sem_data"


def aging_bucket(days: Column) -> Column:
    """Return the aging bucket for a slip that is `days` past due."""
    bucket = F.when(days.isNull(), UNDATED_BUCKET)
    for name, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(days <= max_days, name)
    return bucket.otherwise(OLDEST_BUCKET)


def aggregate_by_aging_bucket(open_ledger: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open slip count, unit count and amount by condominium and aging bucket."""
    return (
        open_ledger.groupBy(
            *UNIT_KEY, aging_bucket(days_past_due(as_of)).alias("faixa")
        )
        .agg(F.count("*").alias("boletos"), F.sum("valor").alias("valor"))
        .groupBy("idcond", "faixa")
        .agg(
            F.sum("boletos").alias("boletos"),
            F.count("*").alias("unidades"),
            total("valor").alias("valor"),
        )
    )


def find_longest_unpaid_streaks(open_ledger: DataFrame) -> DataFrame:
    """Return each unit's unpaid month count, streak count and longest streak (latest if tied)."""
    row_number = F.row_number().over(Window.partitionBy(*UNIT_KEY).orderBy("mes"))
    streaks = (
        aggregate_by_unit_month(open_ledger)
        .withColumn("run", month_index("mes") - row_number)
        .groupBy(*UNIT_KEY, "run")
        .agg(
            F.count("*").alias("meses"),
            F.min("mes").alias("inicio"),
            F.max("mes").alias("fim"),
            total("valor").alias("valor"),
        )
    )
    unit_stats = streaks.groupBy(*UNIT_KEY).agg(
        F.sum("meses").alias("meses_em_aberto"),
        F.count("*").alias("sequencias"),
        F.max(F.struct("meses", "inicio", "fim", "valor")).alias("longest"),
    )
    return unit_stats.select(*UNIT_KEY, "meses_em_aberto", "sequencias", "longest.*")


def pivot_open_amount_by_month(open_ledger: DataFrame) -> DataFrame:
    """Pivot open amounts into month columns `m01` to `m12`, with one row per unit and due year."""
    monthly_totals = [
        F.sum(F.when(F.month("datavencimento") == month, coalesce_zero("valor"))).alias(
            f"m{month:02}"
        )
        for month in range(1, 13)
    ]
    return (
        open_ledger.where(F.col("datavencimento").isNotNull())
        .groupBy(*UNIT_KEY, F.year("datavencimento").alias("ano"))
        .agg(*monthly_totals, total("valor").alias("total"))
    )


def compare_oldest_open_months(open_ledger: DataFrame) -> DataFrame:
    """Compare each unit's oldest open billing month in string and date order; flag mismatches."""
    month = parse_billing_month(F.col("mesreferencia"))
    oldest_months = open_ledger.groupBy(*UNIT_KEY).agg(
        F.min("mesreferencia").alias("mes_texto"),
        F.min(month).alias("mes_calendario"),
        F.count_if(month.isNull()).alias("ilegiveis"),
    )
    months_match = parse_billing_month(F.col("mes_texto")).eqNullSafe(
        F.col("mes_calendario")
    )
    return oldest_months.withColumn("diverge", ~months_match)


@job
def arrears_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report each condominium's open amount by aging bucket."""
    return aggregate_by_aging_bucket(read_open_ledger(spark, data_dir), as_of)


@job
def arrears_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's longest unpaid streak to separate occasional from chronic delinquency."""
    return find_longest_unpaid_streaks(read_open_ledger(spark, data_dir))


@job
def open_amount_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delinquent unit's open amounts as a year-by-month matrix."""
    return pivot_open_amount_by_month(read_open_ledger(spark, data_dir))


@job
def oldest_open_month_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's oldest open month by date, since mixed formats break string ordering."""
    return compare_oldest_open_months(read_open_ledger(spark, data_dir))
