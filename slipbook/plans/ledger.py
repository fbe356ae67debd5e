"""Join slips to units and condominiums.

A slip joins to its unit through its account lines (one per billed item), and any table may contain
duplicate rows. Inputs are always deduplicated or aggregated before a join, so duplicates never
cause join fan-out.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import total
from slipbook.functions.slips import due_month, is_open, is_paid, is_reportable
from slipbook.operators.joins import (
    count_distinct_rows,
    join_counted,
    join_lookup,
    make_partitioner,
)
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER, UNIT_KEY
from slipbook.scratch import new_scratch_path
from slipbook.sinks.tables import VersionedTable
from slipbook.sources.tables import BillingTables, read_billing

# Partition values of the stored ledger table.
OPEN_STATE = "aberto"
PAID_STATE = "pago"
OTHER_STATE = "outro"


def get_registered_units(billing: BillingTables) -> DataFrame:
    """Return the distinct units whose condominium exists in the condominiums table."""
    condominium_ids = billing.condominiums.select("idcond").distinct()
    return join_lookup(billing.units.distinct(), condominium_ids, "idcond", "left_semi")


def filter_to_registered_units(df: DataFrame, billing: BillingTables) -> DataFrame:
    """Return the rows of `df` that belong to a registered unit."""
    return join_lookup(df, get_registered_units(billing), UNIT_KEY).select(*df.columns)


def join_units(slips: DataFrame, billing: BillingTables) -> DataFrame:
    """Return one row per distinct slip and registered unit that it bills.

    The units table is joined last so that, if it is too large to broadcast, a downstream
    aggregation by unit can reuse its shuffle.
    """
    unit_slips = slips.distinct().join(billing.lines.distinct(), SLIP_NUMBER)
    return filter_to_registered_units(_truncate_to_dates(unit_slips), billing)


def join_units_for_subset(slips: DataFrame, billing: BillingTables) -> DataFrame:
    """Like `join_units`, but for a small subset of slips: deduplicate only their account lines."""
    unit_slips = join_lookup(billing.lines, slips.distinct(), SLIP_NUMBER)
    deduplicated = unit_slips.select(*slips.columns, *UNIT_KEY).distinct()
    return filter_to_registered_units(_truncate_to_dates(deduplicated), billing)


def _truncate_to_dates(slips: DataFrame) -> DataFrame:
    """Cast timestamps to dates. Deduplication needs the time of day, but the analyses use days."""
    date_columns = {"datavencimento", "datapagamento"} & set(slips.columns)
    return slips.withColumns({name: F.col(name).cast("date") for name in date_columns})


def ledger(
    billing: BillingTables, slip_columns: Sequence[str] = SLIP_COLUMNS
) -> DataFrame:
    """Return one row per distinct reportable slip and registered unit that it bills.

    Jobs that neither count nor sum slips can pass fewer `slip_columns` to reduce shuffle size.
    """
    return join_units(
        billing.slips.where(is_reportable()).select(*slip_columns), billing
    )


def build_open_ledger(billing: BillingTables) -> DataFrame:
    """Build the `ledger` for open slips only."""
    return join_units_for_subset(billing.slips.where(is_open()), billing)


def read_ledger(
    spark: SparkSession, data_dir: str, slip_columns: Sequence[str] = SLIP_COLUMNS
) -> DataFrame:
    """Read the `store_ledger` table in `data_dir`, or build the ledger from its source tables."""
    table = _get_ledger_table(spark, data_dir)
    if table.exists():
        return table.read().select(*slip_columns, *UNIT_KEY)
    return ledger(read_billing(spark, data_dir), slip_columns)


def read_open_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_ledger`, but return only open slips."""
    table = _get_ledger_table(spark, data_dir)
    if table.exists():
        return table.read().where(F.col("estado") == OPEN_STATE).drop("estado")
    return build_open_ledger(read_billing(spark, data_dir))


def _get_ledger_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{base_dir}/ledger")


def aggregate_by_unit_month(df: DataFrame) -> DataFrame:
    """Sum amounts by unit and due month (`mes`). Rows per unit are bounded by the date range."""
    return (
        df.where(F.col("datavencimento").isNotNull())
        .groupBy(*UNIT_KEY, due_month().alias("mes"))
        .agg(total("valor").alias("valor"))
    )


def get_named_units(units: DataFrame, condominiums: DataFrame) -> DataFrame:
    """Join units to the given `condominiums`, keeping the condominium columns.

    `copies` holds the number of rows that the join would produce without deduplication.
    """
    return join_counted(count_distinct_rows(units), condominiums, "idcond")


def get_named_lines(
    billing: BillingTables,
    condominiums: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Count joined account lines by slip, name in `condominiums` and unit number (`unidade`).

    `partitioner` may partition the lines by slip number before they are aggregated.
    """
    name_columns = condominiums.drop("idcond", "copies").columns
    return (
        partitioner(
            billing.lines.join(get_named_units(billing.units, condominiums), UNIT_KEY)
        )
        .groupBy(SLIP_NUMBER, *name_columns, F.col("numloja").alias("unidade"))
        .agg(F.sum("copies").alias("copies"))
    )


def named_slips(billing: BillingTables, condominiums: DataFrame) -> DataFrame:
    """Return one row per distinct reportable slip, name in `condominiums` and unit (`unidade`).

    Reports identify condominiums by name, so ids with the same name share their unit numbers.
    `copies` is the number of rows that joining all four tables would produce without deduplication.
    """
    slips = billing.slips.where(is_reportable())
    partitioner = make_partitioner(SLIP_NUMBER, slips, billing.lines)
    lines = get_named_lines(billing, condominiums, partitioner)
    return join_counted(count_distinct_rows(partitioner(slips)), lines, SLIP_NUMBER)


@job
def store_ledger(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write the ledger so that a day's analyses share one slip-to-unit join; return its totals.

    Any job that needs only the ledger accepts `table_dir` as its data directory. The table is
    partitioned by state, so the arrears jobs scan only the open partition.
    """
    state = (
        F.when(is_open(), OPEN_STATE).when(is_paid(), PAID_STATE).otherwise(OTHER_STATE)
    )
    ledger_with_state = ledger(read_billing(spark, data_dir)).withColumn(
        "estado", state
    )
    table = _get_ledger_table(spark, table_dir or new_scratch_path(spark, "ledger"))
    return (
        table.commit(ledger_with_state, partition_by=["estado"])
        .groupBy("estado")
        .agg(
            F.count("*").alias("boletos"),
            total("valor").alias("valor"),
            total("valorpagamento").alias("valorpagamento"),
        )
    )
