"""Weekly arrears snapshots as of each Monday, backfilled from due and payment dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF, HISTORY_START
from slipbook.functions.dates import week_start
from slipbook.functions.money import total
from slipbook.functions.slips import is_late
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY


def aggregate_overdue_by_week(
    ledger: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Aggregate overdue slips, units, amount and oldest due date per Monday and condominium.

    Each slip is overdue for one contiguous interval of weeks. Intervals are aggregated per
    condominium before being exploded into weeks, so the cost per slip is independent of the history
    length. To avoid double counting, a unit is counted in an interval only from the first week not
    covered by its earlier intervals.
    """

    def to_week_index(date_col: str) -> Column:
        return F.floor(F.datediff(date_col, F.lit(first_monday)) / 7).cast("int")

    last_week = (last_monday - first_monday).days // 7
    intervals = ledger.where(is_late(last_monday)).withColumns(
        {
            "first": F.greatest(to_week_index("datavencimento") + 1, F.lit(0)),
            "last": F.least(to_week_index("datapagamento"), F.lit(last_week)),
            "boletos": F.lit(1),
        }
    )
    agg_exprs = [
        F.sum("boletos").alias("boletos"),
        F.sum("valor").alias("valor"),
        F.min("datavencimento").alias("datavencimento"),
    ]
    preceding_window = (
        Window.partitionBy(*UNIT_KEY)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    condominium_intervals = (
        intervals.where(F.col("first") <= F.col("last"))
        .groupBy(*UNIT_KEY, "first", "last")
        .agg(*agg_exprs)
        .withColumn(
            "counts_from", F.greatest("first", F.max("last").over(preceding_window) + 1)
        )
        .groupBy("idcond", "first", "last", "counts_from")
        .agg(*agg_exprs, F.count("*").alias("unidades"))
    )
    unit_count = F.when(F.col("week") >= F.col("counts_from"), F.col("unidades"))
    return (
        condominium_intervals.withColumn("week", F.explode(F.sequence("first", "last")))
        .groupBy(
            F.date_add(F.lit(first_monday), F.col("week") * 7).alias("semana"), "idcond"
        )
        .agg(
            F.sum("boletos").alias("boletos"),
            F.sum(unit_count).alias("unidades"),
            total("valor").alias("valor"),
            F.min("datavencimento").alias("vencimento_mais_antigo"),
        )
    )


@job
def weekly_delinquency_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: date = AS_OF
) -> DataFrame:
    """Backfill each condominium's overdue totals for every Monday in the period."""
    return aggregate_overdue_by_week(
        read_ledger(spark, data_dir), week_start(since), week_start(as_of)
    )
