"""Slip version history (SCD Type 2) for reproducing past reports."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import RUN_TIME
from slipbook.functions.changes import is_delete
from slipbook.functions.dates import timestamp_ntz_literal
from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import with_running_sums
from slipbook.plans.changes.merge import apply_changes
from slipbook.plans.entries import read_entries
from slipbook.plans.reports.per_entry import get_entry_slips, slip_detail, unit_summary
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER
from slipbook.scratch import new_scratch_path
from slipbook.sinks.tables import VersionedTable
from slipbook.sources.tables import read_billing, read_table


def with_version_number(changes: DataFrame) -> DataFrame:
    """Add `versao`, a 1-based version number per slip. `changes` must already be deduplicated."""
    versioned = with_running_sums(changes, {"versao": F.lit(1)}, [SLIP_NUMBER], ["seq"])
    return versioned.withColumn("versao", F.col("versao").cast("int"))


def slip_versions(slips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each slip with its validity period. The extract is version 0.

    A delete consumes a version number and closes the previous version, but produces no row.
    """
    change_log = changes.dropna(subset=SLIP_NUMBER).drop("recebido_em").distinct()
    versioned = with_version_number(change_log)
    initial_versions = (
        slips.dropna(subset=SLIP_NUMBER).distinct().withColumn("versao", F.lit(0))
    )
    upserts = versioned.where(~is_delete()).select(
        *SLIP_COLUMNS, "versao", F.col("alterado_em").alias("valido_de")
    )
    end_times = versioned.select(
        SLIP_NUMBER,
        (F.col("versao") - 1).alias("versao"),
        F.col("alterado_em").alias("valido_ate"),
    )
    return (
        upserts.unionByName(initial_versions, allowMissingColumns=True)
        .join(end_times, [SLIP_NUMBER, "versao"], "left")
        .select(
            *upserts.columns, "valido_ate", F.col("valido_ate").isNull().alias("atual")
        )
    )


def get_slips_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the distinct slips at `as_of`, usable as input to any report.

    Uses each slip's highest version up to that time, even if change timestamps are out of order.
    """
    version = F.col("versao")
    has_started = F.col("valido_de").isNull() | (
        F.col("valido_de") <= timestamp_ntz_literal(as_of)
    )
    effective_version = F.when(
        F.col("valido_ate") <= timestamp_ntz_literal(as_of), version + 1
    ).when(has_started, version)
    latest = versions.groupBy(SLIP_NUMBER).agg(F.max(effective_version).alias("versao"))
    return join_lookup(versions, latest, [SLIP_NUMBER, "versao"]).select(*SLIP_COLUMNS)


@job
def slip_version_history(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Store every version of every slip with its validity period."""
    versions = slip_versions(
        read_table(spark, data_dir, "boleto"),
        read_table(spark, data_dir, "boleto_alteracoes"),
    )
    return VersionedTable(
        spark, table_dir or new_scratch_path(spark, "slip-versions")
    ).commit(versions)


@job
def reproduce_unit_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = RUN_TIME + timedelta(weeks=4),
    history_dir: str | None = None,
) -> DataFrame:
    """Rebuild the unit summary as of `moment` to resolve a dispute about a past report.

    `history_dir` is the output of `slip_version_history`. If omitted, the change log is replayed.
    """
    billing = read_billing(spark, data_dir)
    if history_dir:
        slips = get_slips_as_of(VersionedTable(spark, history_dir).read(), moment)
    else:
        change_log = read_table(spark, data_dir, "boleto_alteracoes")
        slips = apply_changes(
            billing.slips,
            change_log.where(F.col("alterado_em") <= timestamp_ntz_literal(moment)),
        )
    snapshot = replace(billing, slips=slips)
    return unit_summary(
        slip_detail(get_entry_slips(snapshot, read_entries(spark, data_dir)))
    )
