"""The current state of every slip seen in the change stream."""

from pyspark.sql import DataFrame, SparkSession

from slipbook.catalog import job
from slipbook.functions.changes import is_delete
from slipbook.functions.slips import slip_number_prefix
from slipbook.plans.changes.merge import get_latest_changes
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER
from slipbook.streaming.base import StreamingTable, read_table_stream


class CurrentSlips(StreamingTable):
    """The latest record (highest `seq`) for each slip number.

    Deleted slips are kept as tombstones (`excluido`) so that an older, late-arriving change cannot
    reinsert them.
    """

    is_stateful = True

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self._slips = self.table("slips", slip_number_prefix())

    def prepare(self, stream: DataFrame) -> DataFrame:
        deleted_flag = is_delete().alias("excluido")
        return get_latest_changes(
            stream.select(*SLIP_COLUMNS, "seq", "alterado_em", deleted_flag)
        )

    def store(self, batch: DataFrame, update_id: int) -> None:
        self._slips.replace(batch.select(SLIP_NUMBER), batch, update_id)

    def read(self) -> DataFrame:
        return self._slips.read()


@job
def stream_slip_upsert(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Upsert newly arrived changes into the table of current slips, and return that table."""
    changes = read_table_stream(spark, data_dir, "boleto_alteracoes")
    return CurrentSlips(spark, state_dir).catch_up(changes)
