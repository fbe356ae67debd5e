"""Billed and collected amounts aggregated by month, by day and as a dashboard cube."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.dates import month_index
from slipbook.functions.money import coalesce_zero, safe_divide, total
from slipbook.functions.slips import (
    due_month,
    is_open,
    is_paid,
    is_settled,
    slip_status,
)
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY

ALL_CONDOMINIUMS_LEVEL = 4


def aggregate_collections_by_month(ledger: DataFrame) -> DataFrame:
    """Sum billed, collected and open amounts by condominium and due month.

    Also computes the year-over-year ratio of billed amounts.
    """
    prior_year_window = (
        Window.partitionBy("idcond").orderBy(month_index("mes")).rangeBetween(-12, -12)
    )
    return (
        ledger.where(F.col("datavencimento").isNotNull())
        .groupBy("idcond", due_month().alias("mes"))
        .agg(
            F.count("*").alias("boletos"),
            total("valor").alias("faturado"),
            total("valorpagamento", where=is_paid()).alias("recebido"),
            total("valor", where=is_open()).alias("em_aberto"),
        )
        .withColumn("taxa", safe_divide("recebido", "faturado"))
        .withColumn(
            "razao_anual",
            safe_divide("faturado", F.max("faturado").over(prior_year_window)),
        )
    )


def aggregate_receipts_by_day(ledger: DataFrame) -> DataFrame:
    """Sum cash receipts by condominium and day, with 7-day, 30-day and month-to-date totals.

    The windows process one row per day, so their partitions are bounded by the date range even for
    very large condominiums.
    """
    daily_window = Window.partitionBy("idcond").orderBy(F.unix_date("dia"))
    month_to_date_window = Window.partitionBy(
        "idcond", F.trunc("dia", "month")
    ).orderBy("dia")

    def cumulative_receipts(days_ago: int) -> Column:
        frame = daily_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce_zero(F.sum("recebido").over(frame))

    return (
        ledger.where(is_settled())
        .groupBy("idcond", F.col("datapagamento").alias("dia"))
        .agg(F.count("*").alias("boletos"), total("valorpagamento").alias("recebido"))
        .withColumns(
            {
                "recebido_7d": cumulative_receipts(0) - cumulative_receipts(7),
                "recebido_30d": cumulative_receipts(0) - cumulative_receipts(30),
                "recebido_mes": F.sum("recebido").over(month_to_date_window),
            }
        )
    )


def build_totals_cube(ledger: DataFrame) -> DataFrame:
    """Build a cube of totals over condominium, due year and status.

    `nivel` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Distinct unit counts
    are exact: years and statuses are rolled up per unit first, which makes the counts additive.
    """
    sums = [F.sum(name).alias(name) for name in ("boletos", "valor", "valorpagamento")]
    grouping_sets = (["ano", "status"], ["ano"], ["status"], [])
    per_unit = (
        ledger.withColumn("boletos", F.lit(1))
        .groupBy(
            *UNIT_KEY,
            F.year("datavencimento").alias("ano"),
            slip_status().alias("status")
        )
        .agg(*sums)
        .groupingSets(
            [[*UNIT_KEY, *dimensions] for dimensions in grouping_sets],
            *UNIT_KEY,
            "ano",
            "status"
        )
        .agg(F.grouping_id().cast("int").alias("nivel"), *sums)
    )
    per_condominium = per_unit.groupBy("nivel", "idcond", "ano", "status").agg(
        F.count("*").alias("unidades"), *sums
    )
    level = F.col("nivel") + F.when(
        F.col("idcond").isNull(), ALL_CONDOMINIUMS_LEVEL
    ).otherwise(0)
    return (
        per_condominium.withColumn("idcond", F.explode(F.array("idcond", F.lit(None))))
        .groupBy(level.alias("nivel"), "idcond", "ano", "status")
        .agg(
            F.sum("boletos").alias("boletos"),
            F.sum("unidades").alias("unidades"),
            total("valor").alias("valor"),
            total("valorpagamento").alias("valorpagamento"),
        )
    )


@job
def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each condominium's monthly billed, collected and open amounts, with yearly growth."""
    return aggregate_collections_by_month(read_ledger(spark, data_dir))


@job
def daily_receipts_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each condominium's daily cash receipts, with rolling and month-to-date totals."""
    return aggregate_receipts_by_day(read_ledger(spark, data_dir))


@job
def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate dashboard totals for every combination of condominium, due year and status."""
    return build_totals_cube(read_ledger(spark, data_dir))
