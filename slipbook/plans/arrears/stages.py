"""Delinquency stage transitions, roll rates and forecasts.

A unit's stage is determined by its oldest overdue slip: 0 if it has none; 1, 2 and 3 for up to 30,
60 and 90 days past due; and 4 beyond that.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF, HISTORY_START
from slipbook.functions.dates import month_starts
from slipbook.functions.slips import is_overdue_on
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import SLIP_NUMBER, UNIT_KEY

STAGES = range(5)
DAYS_PER_STAGE = 30

_SLIP_COLUMNS = [SLIP_NUMBER, "situacao", "datavencimento", "datapagamento"]


def compute_stage_transitions(
    ledger: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Return each unit's stage transition (`de` to `para`) from each date (`mes`) to the next."""
    oldest_due_dates = [
        F.min(F.when(is_overdue_on(day), F.col("datavencimento")))
        for day in snapshot_dates
    ]
    date_array = F.lit(snapshot_dates)
    index = F.col("index")
    return (
        ledger.groupBy(*UNIT_KEY)
        .agg(F.array(*oldest_due_dates).alias("oldest"))
        .select(
            *UNIT_KEY,
            "oldest",
            F.posexplode(F.lit(snapshot_dates[:-1])).alias("index", "mes"),
        )
        .select(
            *UNIT_KEY,
            "mes",
            _delinquency_stage(F.col("oldest")[index], date_array[index]).alias("de"),
            _delinquency_stage(F.col("oldest")[index + 1], date_array[index + 1]).alias(
                "para"
            ),
        )
    )


def _delinquency_stage(oldest_due_date: Column, as_of: Column) -> Column:
    periods_overdue = F.ceil(F.datediff(as_of, oldest_due_date) / DAYS_PER_STAGE)
    return F.least(F.coalesce(periods_overdue, F.lit(0)), F.lit(STAGES[-1])).cast("int")


def compute_roll_rates(ledger: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Count units per month and stage transition, with their share of the source stage."""
    source_stage_window = Window.partitionBy("mes", "de")
    return (
        compute_stage_transitions(ledger, snapshot_dates)
        .groupBy("mes", "de", "para")
        .agg(F.count("*").alias("unidades"))
        .withColumn(
            "taxa", F.col("unidades") / F.sum("unidades").over(source_stage_window)
        )
    )


def forecast_stages(
    ledger: DataFrame, snapshot_dates: list[date], months: int
) -> DataFrame:
    """Forecast units per stage for `months` months using a Markov chain per condominium."""
    from_stage, to_stage = F.col("de"), F.col("para")
    is_latest = F.col("mes") == snapshot_dates[-2]
    transition_counts = [
        F.array(*(F.count_if((from_stage == i) & (to_stage == j)) for j in STAGES))
        for i in STAGES
    ]
    current_counts = F.array(
        *(
            F.count_if(is_latest & (to_stage == stage)).cast("double")
            for stage in STAGES
        )
    )
    markov_chains = (
        compute_stage_transitions(ledger, snapshot_dates)
        .groupBy("idcond")
        .agg(F.array(*transition_counts).alias("moves"), current_counts.alias("now"))
        .withColumn("chances", F.transform("moves", _transition_probabilities))
    )
    forecast = F.aggregate(
        F.sequence(F.lit(1), F.lit(months)),
        F.array("now"),
        lambda acc, _: F.array_append(acc, _apply_markov_step(F.element_at(acc, -1))),
    )
    return (
        markov_chains.select("idcond", F.posexplode(forecast).alias("passo", "units"))
        .where(F.col("passo") > 0)
        .select("idcond", "passo", F.posexplode("units").alias("estagio", "unidades"))
    )


def _transition_probabilities(moves: Column, from_stage: Column) -> Column:
    """Normalize a stage's outgoing transition counts, treating a stage with none as absorbing."""
    total_count = reduce(operator.add, (moves[to_stage] for to_stage in STAGES))
    return F.transform(
        moves,
        lambda count, to_stage: F.coalesce(
            F.try_divide(count, total_count), (to_stage == from_stage).cast("int")
        ),
    )


def _apply_markov_step(unit_counts: Column) -> Column:
    transition_matrix = F.col("chances")
    return F.array(
        *(
            reduce(
                operator.add, (unit_counts[i] * transition_matrix[i][j] for i in STAGES)
            )
            for j in STAGES
        )
    )


@job
def arrears_roll_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report the monthly share of units moving between each pair of delinquency stages."""
    snapshot_dates = month_starts(after=since, until=as_of)
    return compute_roll_rates(
        read_ledger(spark, data_dir, _SLIP_COLUMNS), snapshot_dates
    )


@job
def project_arrears_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: date = AS_OF,
    months: int = 12,
) -> DataFrame:
    """Forecast each condominium's monthly unit count per stage from historical roll rates."""
    snapshot_dates = month_starts(after=since, until=as_of)
    return forecast_stages(
        read_ledger(spark, data_dir, _SLIP_COLUMNS), snapshot_dates, months
    )
