"""Forecasts each condominium's monthly cash receipts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.dates import month_index, month_start
from slipbook.functions.money import coalesce_zero
from slipbook.functions.slips import is_settled
from slipbook.plans.ledger import read_ledger
from slipbook.scratch import materialize

LEVEL_MONTHS = 6
MAX_MONTHLY_GROWTH = 0.05


def forecast_receipts(ledger: DataFrame, first_month: date, months: int) -> DataFrame:
    """Return forecast (`previsto`) and actual (`realizado`) receipts for `months` months.

    A condominium's baseline is its trailing six-month median, which is robust to one-off levies and
    arrears payments. Individual trends are mostly noise, so all use the portfolio's median growth
    rate relative to the preceding six months. The forecast starts at `first_month` and is fitted
    only on earlier payments.
    """
    offset = month_index("datapagamento") - month_index(F.lit(first_month))
    monthly_receipts = (
        ledger.where(is_settled() & (offset < months))
        .groupBy(
            "idcond", F.greatest(offset, F.lit(-2 * LEVEL_MONTHS - 1)).alias("offset")
        )
        .agg(F.sum("valorpagamento").alias("received"))
    )
    series = materialize(
        monthly_receipts.groupBy("idcond")
        .agg(
            F.min("offset").alias("since"),
            F.map_from_entries(F.collect_list(F.struct("offset", "received"))).alias(
                "by_month"
            ),
        )
        .where(F.col("since") < 0)
        .withColumns(
            {
                "level": _baseline_level(before=0),
                "earlier": _baseline_level(before=-LEVEL_MONTHS),
            }
        )
    )
    growth_rate = F.log(F.try_divide("level", "earlier")) / LEVEL_MONTHS
    median_rate = series.agg(
        F.zeroifnull(F.percentile_approx(growth_rate, 0.5))
    ).scalar()
    growth = F.greatest(
        F.lit(-MAX_MONTHLY_GROWTH), F.least(median_rate, F.lit(MAX_MONTHLY_GROWTH))
    )
    months_ahead = (
        F.col("step") + (F.least(-F.col("since"), F.lit(LEVEL_MONTHS)) + 1) / 2
    )
    return series.withColumn("step", F.explode(F.lit(list(range(months))))).select(
        "idcond",
        F.add_months(F.lit(month_start(first_month)), "step").alias("mes"),
        _receipts_at_offset(F.col("step")).alias("realizado"),
        F.greatest(F.col("level") * F.exp(growth * months_ahead), F.lit(0.0)).alias(
            "previsto"
        ),
    )


def _receipts_at_offset(offset: Column) -> Column:
    return coalesce_zero(F.try_element_at("by_month", offset))


def _baseline_level(before: int) -> Column:
    """Return the median receipts of up to six months of history preceding offset `before`."""
    offsets = F.sequence(
        F.greatest("since", F.lit(before - LEVEL_MONTHS)), F.lit(before - 1)
    )
    amounts = F.array_sort(
        F.transform(offsets, lambda offset: _receipts_at_offset(offset).cast("double"))
    )
    count = F.size(offsets)
    median = (
        amounts[((count - 1) / 2).cast("int")] + amounts[(count / 2).cast("int")]
    ) / 2
    return F.when(F.col("since") < before, median)


@job
def forecast_monthly_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months_back: int = 4,
    months: int = 3,
) -> DataFrame:
    """Return each condominium's forecast and actual monthly cash receipts.

    By default, backtests the model on past months. Set `months_back` to 0 to start the forecast
    from the current month.
    """
    return forecast_receipts(
        read_ledger(spark, data_dir), month_start(as_of, -months_back), months
    )
