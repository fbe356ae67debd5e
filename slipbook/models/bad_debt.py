"""Bad debt estimation for open slips using the roll-rate method.

At the start of each month, every unpaid slip is assigned a risk class based on its days past due
and the time since its unit's last payment. Historical data gives each class's monthly rates of
payment and of transition to other classes. Compounding this transition matrix gives the probability
that a slip is still unpaid at write-off, even though no slip has been observed for that long.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF, HISTORY_START
from slipbook.functions.dates import month_starts
from slipbook.functions.money import safe_divide, total
from slipbook.functions.slips import is_open
from slipbook.operators.joins import join_lookup
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY
from slipbook.scratch import materialize

WRITE_OFF_AFTER_MONTHS = 60
DAYS_ISSUED_BEFORE_DUE = 20

AGE_BOUNDS_DAYS = (0, 30, 60, 90, 180, 360, 720)
INACTIVITY_BOUNDS_DAYS = (45, 120, 270)
AGE_BANDS = len(AGE_BOUNDS_DAYS) + 1
SILENCE_BANDS = len(INACTIVITY_BOUNDS_DAYS) + 1
NUM_RISK_CLASSES = AGE_BANDS * SILENCE_BANDS

# Pseudo-count that shrinks the rate of a class with few slips towards the rate of its age band.
PRIOR_WEIGHT = 20


def snapshot_unpaid_slips(
    ledger: DataFrame, dates: list[date], once_issued: bool = False
) -> DataFrame:
    """Return one row per unpaid slip and snapshot `day`, with its `risk_class` on that day.

    `next_class` is the class at the next snapshot, or null if the slip was paid before then. With
    `once_issued`, a slip is excluded from snapshots before its estimated issue date.
    """
    paid_on = F.col("datapagamento")
    index = F.col("index")
    last_payments = ledger.groupBy(*UNIT_KEY).agg(
        F.array(*(F.max(F.when(paid_on < day, paid_on)) for day in dates)).alias(
            "last_payments"
        )
    )

    def is_unpaid(day: Column) -> Column:
        return (is_open() & day.isNotNull()) | (paid_on >= day)

    def risk_class_at(snapshot_index: Column) -> Column:
        day = F.get(F.lit(dates), snapshot_index)
        age_band = _band_index(
            F.zeroifnull(F.datediff(day, "datavencimento")), AGE_BOUNDS_DAYS
        )
        last_paid = F.coalesce(
            F.get("last_payments", snapshot_index), "datavencimento", day
        )
        inactivity_band = _band_index(
            F.datediff(day, last_paid), INACTIVITY_BOUNDS_DAYS
        )
        return F.when(is_unpaid(day), age_band * SILENCE_BANDS + inactivity_band)

    def is_in_snapshot(snapshot_index: Column) -> Column:
        day = F.get(F.lit(dates), snapshot_index)
        was_issued = F.datediff("datavencimento", day) <= DAYS_ISSUED_BEFORE_DUE
        return is_unpaid(day) & was_issued if once_issued else is_unpaid(day)

    indices = F.filter(F.lit(list(range(len(dates)))), is_in_snapshot)
    return (
        join_lookup(
            ledger.withColumn("index", F.explode(indices)), last_payments, UNIT_KEY
        )
        .withColumn("day", F.get(F.lit(dates), index))
        .withColumns(
            {"risk_class": risk_class_at(index), "next_class": risk_class_at(index + 1)}
        )
        .drop("index", "last_payments")
    )


def _band_index(days: Column, bounds: tuple[int, ...]) -> Column:
    return sum((days > bound).cast("int") for bound in bounds)


def estimate_roll_rates(ledger: DataFrame, since: date, as_of: date) -> np.ndarray:
    """Estimate the monthly class transition matrix; one minus a row's sum is its payment rate.

    Uses only data available on `as_of`. The ledger must be complete from `since` onwards: if paid
    slips have been archived, the remaining ones bias the estimate towards non-payment.
    """
    dates = month_starts(after=since, until=as_of)
    snapshots = snapshot_unpaid_slips(ledger, dates, once_issued=True).where(
        F.col("day") < dates[-1]
    )
    totals = np.zeros(NUM_RISK_CLASSES)
    transitions = np.zeros((NUM_RISK_CLASSES, NUM_RISK_CLASSES))
    for source, target, n_slips in (
        snapshots.groupBy("risk_class", "next_class").count().collect()
    ):
        totals[source] += n_slips
        if target is not None:
            transitions[source, target] = n_slips

    unpaid = transitions.sum(axis=1, keepdims=True)
    conditional_rates = np.where(
        unpaid > 0, transitions / np.maximum(unpaid, 1), np.eye(NUM_RISK_CLASSES)
    )
    return _estimate_unpaid_probabilities(unpaid, totals)[:, None] * conditional_rates


def _estimate_unpaid_probabilities(
    unpaid: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return smoothed non-payment rates; an empty age band inherits the previous band's rate."""
    rates, band_rate = [], 1.0
    for band_unpaid, band_totals in zip(
        unpaid.reshape(AGE_BANDS, -1), totals.reshape(AGE_BANDS, -1)
    ):
        if band_totals.any():
            band_rate = band_unpaid.sum() / band_totals.sum()
        rates.extend(
            (band_unpaid + PRIOR_WEIGHT * band_rate) / (band_totals + PRIOR_WEIGHT)
        )
    return np.array(rates)


def loss_rate(roll_rates: np.ndarray, months: int) -> Column:
    """Return the probability that a slip is still unpaid after `months`, given its `risk_class`."""
    rates = np.linalg.matrix_power(roll_rates, months).sum(axis=1).clip(0, 1)
    return F.get(F.lit(rates.tolist()), "risk_class")


def compute_unit_provisions(
    ledger: DataFrame, since: date, as_of: date, months: int
) -> DataFrame:
    """Compute each unit's open slip count, open balance and expected unpaid amount after `months`.

    Slips without a positive amount are not receivables and are excluded.
    """
    ledger = materialize(
        ledger.select(*UNIT_KEY, "situacao", "datavencimento", "datapagamento", "valor")
    )
    rate = loss_rate(estimate_roll_rates(ledger, since, as_of), months).cast(
        "decimal(7,6)"
    )
    return (
        snapshot_unpaid_slips(ledger, [as_of])
        .where(is_open() & (F.col("valor") > 0))
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("boletos"),
            total("valor").alias("valor_em_aberto"),
            total(F.col("valor") * rate).alias("provisao"),
        )
    )


def aggregate_condominium_provisions(unit_provisions: DataFrame) -> DataFrame:
    """Aggregate `compute_unit_provisions` by condominium and add the provision coverage ratio."""
    return (
        unit_provisions.groupBy("idcond")
        .agg(
            F.count("*").alias("unidades"),
            F.sum("boletos").alias("boletos"),
            total("valor_em_aberto").alias("valor_em_aberto"),
            total("provisao").alias("provisao"),
        )
        .withColumn("cobertura", safe_divide("provisao", "valor_em_aberto"))
    )


@job
def estimate_bad_debt(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START,
    as_of: date = AS_OF,
    months: int = WRITE_OFF_AFTER_MONTHS,
    per_unit: bool = False,
) -> DataFrame:
    """Estimate the bad debt provision for open balances, per condominium or per unit."""
    unit_provisions = compute_unit_provisions(
        read_ledger(spark, data_dir), since, as_of, months
    )
    return (
        unit_provisions
        if per_unit
        else aggregate_condominium_provisions(unit_provisions)
    )
