"""Incrementally merge the change log into the slips to avoid a full reload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.changes import is_delete
from slipbook.functions.slips import slip_number_prefix
from slipbook.operators.joins import join_lookup
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER
from slipbook.scratch import new_scratch_path
from slipbook.sinks.partitioned import PartitionedTable
from slipbook.sources.tables import read_table


def get_latest_changes(changes: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the change with the highest `seq` per slip number. Also supports streaming input."""
    group_keys = [SLIP_NUMBER, *also_by]
    values = F.struct(*(name for name in changes.columns if name not in group_keys))
    return (
        changes.dropna(subset=SLIP_NUMBER)
        .groupBy(*group_keys)
        .agg(F.max_by(values, "seq").alias("latest"))
        .select(*group_keys, "latest.*")
    )


def apply_changes(slips: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per slip number, replacing or deleting all rows with that number."""
    latest = get_latest_changes(changes.select(*SLIP_COLUMNS, "seq", "operacao"))
    return _get_unchanged_slips(slips, changes).unionByName(
        latest.where(~is_delete()).select(*SLIP_COLUMNS)
    )


def _get_unchanged_slips(slips: DataFrame, changes: DataFrame) -> DataFrame:
    return join_lookup(
        slips, changes.select(SLIP_NUMBER).distinct(), SLIP_NUMBER, "left_anti"
    )


class SlipTable:
    """A persisted slip table with idempotent, order-independent merges.

    Each changed slip stores the `seq` of its latest change. Deleted slips are kept as tombstones,
    so that an older, late-arriving change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, slip_number_prefix())

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def load(self, slips: DataFrame) -> None:
        """Initialize the table from a full extract, unless it already exists."""
        null_change_columns = {
            "seq": F.lit(None).cast("long"),
            "operacao": F.lit(None).cast("string"),
        }
        self._table.load(slips.withColumns(null_change_columns))

    def merge(self, changes: DataFrame) -> None:
        """Upsert and delete slips. Readers see the previous snapshot until the merge commits."""
        changes = changes.dropna(subset=SLIP_NUMBER).select(
            *SLIP_COLUMNS, "seq", "operacao"
        )

        def merge_into(existing: DataFrame) -> DataFrame:
            is_change = F.col("seq").isNotNull()
            latest = get_latest_changes(existing.where(is_change).unionByName(changes))
            return _get_unchanged_slips(
                existing.where(~is_change), changes
            ).unionByName(latest)

        self._table.rewrite(changes, changes.schema, merge_into)

    def read(self) -> DataFrame:
        """Return the current slips, with a null `seq` for those that never changed."""
        return (
            self._table.read()
            .where(F.col("seq").isNull() | ~is_delete())
            .drop("operacao")
        )


@job
def merge_slip_changes(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the slip table, loading the full extract on the first run.

    The table is partitioned by slip number range, and a merge rewrites only affected partitions.
    """
    table = SlipTable(spark, table_dir or new_scratch_path(spark, "slips"))
    if not table.exists():
        table.load(read_table(spark, data_dir, "boleto"))
    table.merge(read_table(spark, data_dir, "boleto_alteracoes"))
    return table.read()
