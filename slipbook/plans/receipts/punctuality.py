"""Payment delay metrics. Lateness is based on dates here, whereas the reports use amounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.money import safe_divide
from slipbook.functions.slips import due_month, is_late, is_overpaid, payment_delay
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY
from slipbook.scratch import new_scratch_path
from slipbook.sinks.tables import VersionedTable

DELAY_PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 10_000

# 2 ** 14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_punctuality(ledger: DataFrame) -> DataFrame:
    """Count on-time and late payments per condominium, with mean and exact percentile delays.

    Percentiles come from a histogram of delay days, so no task holds all of a condominium's
    payments.
    """
    delay, late_count = F.col("delay"), F.col("late")
    delay_window = Window.partitionBy("idcond").orderBy("delay")
    histogram = (
        ledger.dropna(subset=["datavencimento", "datapagamento"])
        .withColumn("delay", F.greatest(payment_delay(), F.lit(0)))
        .groupBy("idcond", "delay")
        .agg(
            F.count_if(delay == 0).alias("timely"),
            F.count_if(delay > 0).alias("late"),
            F.count_if((delay > 0) & ~is_overpaid()).alias("free"),
        )
        .withColumn("late_so_far", F.sum(late_count).over(delay_window))
        .withColumn("late_in_all", F.sum(late_count).over(Window.partitionBy("idcond")))
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("late_so_far") * 100 >= F.col("late_in_all") * percent
        return F.min(F.when((delay > 0) & meets_threshold, delay))

    return histogram.groupBy("idcond").agg(
        F.sum("timely").alias("no_prazo"),
        F.sum(late_count).alias("atrasados"),
        F.sum("free").alias("atrasados_sem_juros"),
        safe_divide(F.sum(delay * late_count), F.sum(late_count)).alias("atraso_medio"),
        percentile(50).alias("atraso_p50"),
        percentile(90).alias("atraso_p90"),
    )


def estimate_delay_percentiles(ledger: DataFrame) -> DataFrame:
    """Estimate payment delay percentiles per due month and overall (null `mes`)."""
    probabilities = [percent / 100 for percent in DELAY_PERCENTILES]
    estimates = (
        ledger.dropna(subset=["datavencimento", "datapagamento"])
        .select(due_month().alias("mes"), payment_delay().alias("delay"))
        .rollup("mes")
        .agg(
            F.count("*").alias("boletos"),
            F.percentile_approx("delay", probabilities, PERCENTILE_ACCURACY).alias(
                "delays"
            ),
        )
    )
    percentiles = (
        F.col("delays")[i].alias(f"p{p}") for i, p in enumerate(DELAY_PERCENTILES)
    )
    return estimates.select("mes", "boletos", *percentiles)


def late_unit_sketches(ledger: DataFrame, as_of: date) -> DataFrame:
    """Count late slips and build a HyperLogLog sketch of their units for each due month."""
    return (
        ledger.where(is_late(as_of))
        .groupBy(
            F.year("datavencimento").alias("ano"),
            F.month("datavencimento").alias("mes"),
        )
        .agg(
            F.count("*").alias("boletos"),
            F.hll_sketch_agg(F.xxhash64(*UNIT_KEY), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_late_units(sketches: DataFrame) -> DataFrame:
    """Roll up late slip counts and estimated distinct units by month, by year and overall."""
    return sketches.rollup("ano", "mes").agg(
        F.sum("boletos").alias("boletos"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unidades"),
    )


@job
def payment_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each condominium's on-time and late payments, and late payments without interest."""
    return compute_punctuality(read_ledger(spark, data_dir))


@job
def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment delay, by month and overall."""
    return estimate_delay_percentiles(read_ledger(spark, data_dir))


@job
def approx_late_units(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    table_dir: str | None = None,
) -> DataFrame:
    """Store monthly sketches of late-paying units and estimate their distinct count per period."""
    table = VersionedTable(
        spark, table_dir or new_scratch_path(spark, "late-unit-sketches")
    )
    sketches = table.commit(late_unit_sketches(read_ledger(spark, data_dir), as_of))
    return estimate_late_units(sketches)
