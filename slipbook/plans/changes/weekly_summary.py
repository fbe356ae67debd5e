"""Weekly condominium metrics, updated incrementally from the change log.

Each change subtracts the slip's previous values from its units and adds the new ones. A week's
totals are the previous week's plus these signed deltas, so any number of weeks can be computed in
one pass. Unit balances are stored after each refresh as the starting point for the next.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import LATEST_RUN_TIME
from slipbook.functions.changes import is_delete
from slipbook.functions.dates import latest_weekly_run, timestamp_ntz_literal
from slipbook.functions.money import total
from slipbook.operators.joins import join_lookup
from slipbook.plans.changes.merge import get_latest_changes
from slipbook.plans.entries import read_entries
from slipbook.plans.reports import portfolio
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER, UNIT_KEY
from slipbook.scratch import materialize, new_scratch_path
from slipbook.sinks.tables import VersionedTable
from slipbook.sources.tables import BillingTables, read_billing, read_table

_ALREADY_COUNTED = -1


class WeeklyHistory:
    """Persisted weekly metrics for one extract and its change log."""

    def __init__(self, spark: SparkSession, path: str):
        self._weeks = VersionedTable(spark, f"{path}/weeks")
        self._balances = VersionedTable(spark, f"{path}/unit-balances")

    def refresh(
        self,
        billing: BillingTables,
        entries: DataFrame,
        changes: DataFrame,
        run_times: list[datetime],
    ) -> None:
        """Compute and store metrics for each of `run_times` from the changes received before it.

        Previously stored weeks are overwritten if they are in `run_times`, and kept otherwise.
        """
        run_times = sorted(run_times)
        deltas = materialize(self._movements(billing, changes, run_times))
        units = portfolio.get_listed_units(billing, entries)
        totals = _compute_weekly_totals(
            portfolio.regroup_by_condominium_name(deltas, units, also_by=["week"]),
            run_times,
        )
        self._weeks.commit(
            totals, notes={"weeks": [str(run_time.date()) for run_time in run_times]}
        )
        self._balances.commit(
            portfolio.aggregate_metrics(deltas, UNIT_KEY),
            notes={"until": run_times[-1].isoformat()},
        )

    def read(self) -> DataFrame:
        """Return the metrics for every stored week, from the latest refresh that included it."""
        parts, seen_weeks = [], set()
        for version in self._weeks.history():
            if weeks := set(version.notes["weeks"]) - seen_weeks:
                parts.append(
                    self._weeks.read(version).where(F.col("semana").isin(*weeks))
                )
                seen_weeks |= weeks
        return reduce(DataFrame.unionByName, parts or [self._weeks.read()])

    def _movements(
        self, billing: BillingTables, changes: DataFrame, run_times: list[datetime]
    ) -> DataFrame:
        """Return metric deltas per unit and `week`, with opening balances included in week 0.

        Uses stored balances from before the first run if available, and the extract otherwise.
        """
        for version in self._balances.history():
            processed_until = datetime.fromisoformat(version.notes["until"])
            if processed_until < run_times[0]:
                opening_balances = self._balances.read(version).withColumn(
                    "week", F.lit(0)
                )
                slip_deltas = _build_slip_deltas(
                    billing.slips,
                    _get_versions_by_week(changes, run_times, processed_until),
                )
                return opening_balances.unionByName(
                    _aggregate_deltas_by_unit(slip_deltas, billing.lines)
                )
        extract = billing.slips.withColumns({"sign": F.lit(1), "week": F.lit(0)})
        slip_deltas = _build_slip_deltas(
            billing.slips, _get_versions_by_week(changes, run_times, datetime.min)
        )
        return _aggregate_deltas_by_unit(
            extract.unionByName(slip_deltas), billing.lines
        )


def _aggregate_deltas_by_unit(slip_deltas: DataFrame, lines: DataFrame) -> DataFrame:
    metrics = portfolio.aggregate_metrics_by_unit(slip_deltas, lines, ["week", "sign"])
    return portfolio.scale_metrics(metrics, "sign").drop("sign")


def _get_versions_by_week(
    changes: DataFrame, run_times: list[datetime], processed_until: datetime
) -> DataFrame:
    """Return each slip's latest change as of each run, valid for run indexes [`week`, `until`)."""
    received_at = F.col("recebido_em")
    week = F.when(
        received_at < timestamp_ntz_literal(processed_until), _ALREADY_COUNTED
    )
    for index, run_time in enumerate(run_times):
        week = week.when(received_at < timestamp_ntz_literal(run_time), index)
    slip_window = Window.partitionBy(SLIP_NUMBER).orderBy("week")
    received_changes = changes.where(
        received_at < timestamp_ntz_literal(run_times[-1])
    ).select(*SLIP_COLUMNS, "seq", "operacao", week.alias("week"))
    return (
        get_latest_changes(received_changes, also_by=["week"])
        .withColumn("highest", F.max("seq").over(slip_window))
        .where(F.col("seq") == F.col("highest"))
        .withColumn("until", F.lead("week").over(slip_window))
    )


def _build_slip_deltas(slips: DataFrame, versions: DataFrame) -> DataFrame:
    """Emit each slip version with `sign` 1 in the `week` it takes effect and -1 when it expires."""
    versions = materialize(versions)
    first_change_weeks = versions.groupBy(SLIP_NUMBER).agg(F.min("week").alias("until"))
    superseded = join_lookup(slips, first_change_weeks, SLIP_NUMBER)
    periods = versions.where(~is_delete()).unionByName(
        superseded, allowMissingColumns=True
    )
    week_by_sign = F.create_map(F.lit(1), "week", F.lit(-1), "until")
    deltas = periods.select(
        *SLIP_COLUMNS, F.explode(week_by_sign).alias("sign", "week")
    )
    return deltas.where(F.col("week") != _ALREADY_COUNTED)


def _compute_weekly_totals(deltas: DataFrame, run_times: list[datetime]) -> DataFrame:
    """Compute running totals per condominium. A unit is delinquent while it has open slips."""
    open_delta = F.col("boletos_em_aberto")
    open_count = F.sum(open_delta).over(
        Window.partitionBy(*portfolio.NAMED_UNIT_KEY).orderBy("week")
    )
    delinquency_delta = (open_count > 0).cast("long") - (
        open_count - open_delta > 0
    ).cast("long")
    run_dates = F.lit([run_time.date() for run_time in run_times])
    return (
        deltas.withColumn("turned", delinquency_delta)
        .groupBy("condominio", "week")
        .agg(
            *(F.sum(name).alias(name) for name in ("turned", *portfolio.METRIC_COLUMNS))
        )
        .withColumn(
            "semana", F.explode(F.slice(run_dates, F.col("week") + 1, len(run_times)))
        )
        .groupBy("semana", "condominio")
        .agg(
            F.sum("boletos").alias("boletos"),
            F.sum(open_delta).alias("boletos_em_aberto"),
            F.sum("turned").alias("unidades_inadimplentes"),
            total("valor_total_em_aberto").alias("valor_total_em_aberto"),
            total("valor_total_pago").alias("valor_total_pago"),
        )
        .where(F.col("boletos") > 0)
        .drop("boletos")
    )


@job
def refresh_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = LATEST_RUN_TIME,
    weeks: int = 11,
    table_dir: str | None = None,
) -> DataFrame:
    """Store each condominium's metrics for the last `weeks` weekly runs and return the history.

    Runs are on Mondays at 06:00, so a `run_time` later in the week repeats that week's run.
    """
    history = WeeklyHistory(
        spark, table_dir or new_scratch_path(spark, "weekly-summary")
    )
    history.refresh(
        read_billing(spark, data_dir),
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "boleto_alteracoes"),
        [
            latest_weekly_run(run_time) - timedelta(weeks=offset)
            for offset in range(weeks)
        ],
    )
    return history.read()
