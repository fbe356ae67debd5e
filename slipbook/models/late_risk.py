"""Predicts the risk that a unit's slips for a month become more than 30 days past due."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.dates import month_index, month_start
from slipbook.functions.slips import due_month, is_open, is_paid, payment_delay
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY
from slipbook.scratch import materialize

GRACE_DAYS = 30
DELAY_RANGE = (-10, 90)


def build_late_payment_examples(ledger: DataFrame) -> DataFrame:
    """Build the label `atrasou` and `features` for each unit and month with slips due.

    To avoid leakage, features use only data available before the month began. They exclude the
    status code, which is overwritten when a slip is paid.
    """
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy(month_index("mes"))

    def past_sum(column: str, months: int | None = None) -> Column:
        start = -months if months else Window.unboundedPreceding
        return F.zeroifnull(F.sum(column).over(unit_window.rangeBetween(start, -1)))

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    unpaid = past_sum("due") - past_sum("cleared")
    newly_unpaid = past_sum("due", 1) - past_sum("cleared_at_once", 1)
    features = [
        F.log1p(unpaid),
        unpaid > 0,
        unpaid > newly_unpaid,
        ratio(newly_unpaid, past_sum("due", 1)),
        ratio(past_sum("due", 3) - past_sum("cleared_at_once", 3), past_sum("due", 3)),
        ratio(past_sum("cleared_very_late") + unpaid, past_sum("due")),
        F.log1p(past_sum("cleared_very_late")),
        ratio(past_sum("cleared_late"), past_sum("cleared")),
        ratio(past_sum("delay"), past_sum("cleared")),
        ratio(past_sum("delay", 3), past_sum("cleared", 3)),
        past_sum("cleared", 1) == 0,
        1 / (past_sum("due") + 1),
        F.col("prepaid") == F.col("due"),
        F.log("due"),
    ]
    return (
        _aggregate_monthly_activity(ledger)
        .withColumn(
            "features", F.array(*(feature.cast("double") for feature in features))
        )
        .where(F.col("due") > 0)
        .select(*UNIT_KEY, "mes", "atrasou", "features")
    )


def _aggregate_monthly_activity(ledger: DataFrame) -> DataFrame:
    """Aggregate due and cleared slips by unit and month.

    A slip counts as cleared in its payment month or its due month, whichever is later.
    """
    paid_month = F.trunc("datapagamento", "month")
    delay = payment_delay()
    cleared_month = F.greatest(due_month(), paid_month)
    is_due = F.col("mes") == due_month()
    is_cleared = is_paid() & (F.col("mes") == cleared_month)
    lower, upper = map(F.lit, DELAY_RANGE)
    return (
        ledger.dropna(subset="datavencimento")
        .withColumn(
            "mes", F.explode(F.array_distinct(F.array(due_month(), cleared_month)))
        )
        .groupBy(*UNIT_KEY, "mes")
        .agg(
            (F.count_if(is_due & (is_open() | (delay > GRACE_DAYS))) > 0).alias(
                "atrasou"
            ),
            F.count_if(is_due).alias("due"),
            F.count_if(paid_month < due_month()).alias("prepaid"),
            F.count_if(is_cleared).alias("cleared"),
            F.count_if(is_cleared & is_due).alias("cleared_at_once"),
            F.count_if(is_cleared & (delay > 0)).alias("cleared_late"),
            F.count_if(is_cleared & (delay > GRACE_DAYS)).alias("cleared_very_late"),
            F.sum(F.when(is_cleared, F.greatest(lower, F.least(delay, upper)))).alias(
                "delay"
            ),
        )
    )


def predict_late_payment_risk(
    ledger: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Predict the late payment risk (`risco`) of each example from `first_month` to `last_month`.

    Trains a logistic regression on earlier months. The month just before `first_month` is excluded
    because its 30-day grace period had not elapsed at scoring time. If the training data has fewer
    than two classes, all examples get the same risk, given by Laplace's rule of succession.
    """
    examples = materialize(build_late_payment_examples(ledger))
    examples = examples.withColumn("features", array_to_vector("features"))
    training = examples.where(F.col("mes") < month_start(first_month, -1))
    scored = examples.where(F.col("mes").between(first_month, last_month))
    n_late, n_examples = training.agg(F.count_if("atrasou"), F.count("*")).first()
    if 0 < n_late < n_examples:
        label = F.col("atrasou").cast("double").alias("label")
        estimator = LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
        )
        scored = estimator.fit(training.select("features", label)).transform(scored)
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit((n_late + 1) / (n_examples + 2))
    return scored.select(*UNIT_KEY, "mes", "atrasou", risk.alias("risco"))


@job
def predict_late_payment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months_back: int = 5,
    months: int = 4,
) -> DataFrame:
    """Predict each unit's risk, as of the start of a month, of paying over 30 days late or never.

    By default, backtests the model on the most recent months with known outcomes.
    Set `months_back` to 0 to start scoring from the current month.
    """
    first_month = month_start(as_of, -months_back)
    last_month = month_start(first_month, months - 1)
    return predict_late_payment_risk(
        read_ledger(spark, data_dir), first_month, last_month
    )
