"""Compare delinquent units before and after applying the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import total
from slipbook.functions.slips import is_open
from slipbook.plans.changes.merge import apply_changes
from slipbook.plans.entries import read_entries
from slipbook.plans.reports.portfolio import (
    NAMED_UNIT_KEY,
    aggregate_metrics_by_unit,
    get_listed_units,
    regroup_by_condominium_name,
)
from slipbook.sources.tables import BillingTables, read_billing, read_table


def compute_debt_movements(
    billing: BillingTables, entries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare each listed unit's open slip count and amount before and after the changes.

    `mudanca` classifies the difference. Both snapshots are unioned before the join to the account
    lines, so the largest table is scanned only once.
    """
    open_before = billing.slips.where(is_open())
    open_after = apply_changes(open_before, changes).where(is_open())
    snapshots = open_before.withColumn("after", F.lit(False)).unionByName(
        open_after.withColumn("after", F.lit(True))
    )
    unit_metrics = aggregate_metrics_by_unit(
        snapshots, billing.lines, also_by=["after"]
    )
    metrics = regroup_by_condominium_name(
        unit_metrics, get_listed_units(billing, entries), also_by=["after"]
    )

    is_after = F.col("after")
    open_count = F.col("boletos_em_aberto")
    comparison = metrics.groupBy(*NAMED_UNIT_KEY).agg(
        F.sum(F.when(~is_after, open_count).otherwise(0)).alias("boletos_antes"),
        F.sum(F.when(is_after, open_count).otherwise(0)).alias("boletos_depois"),
        total("valor_total_em_aberto", where=~is_after).alias("valor_antes"),
        total("valor_total_em_aberto", where=is_after).alias("valor_depois"),
    )
    return comparison.withColumn(
        "mudanca",
        F.when(F.col("boletos_antes") == 0, "novo")
        .when(F.col("boletos_depois") == 0, "quitado")
        .when(F.col("valor_depois") > F.col("valor_antes"), "aumentou")
        .when(F.col("valor_depois") < F.col("valor_antes"), "diminuiu")
        .otherwise("igual"),
    )


@job
def delinquent_units_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delinquent unit's debt as new, cleared, increased, decreased or unchanged."""
    changes = read_table(spark, data_dir, "boleto_alteracoes")
    return compute_debt_movements(
        read_billing(spark, data_dir), read_entries(spark, data_dir), changes
    )
