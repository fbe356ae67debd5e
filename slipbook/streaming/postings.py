"""Daily postings per condominium, aggregated from the change stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.changes import is_delete, is_insert, is_paid_after_change
from slipbook.functions.money import total
from slipbook.functions.slips import slip_number_prefix
from slipbook.schemas import SLIP_NUMBER
from slipbook.scratch import materialize
from slipbook.sources.tables import read_table
from slipbook.streaming.base import StreamingTable, read_table_stream

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def aggregate_postings_by_day(changes: DataFrame, billed_slips: DataFrame) -> DataFrame:
    """Aggregate changes, new slips, deletes and payments by change date and condominium.

    A change is counted for every condominium that `billed_slips` maps its slip number to, or under
    a null `idcond` if there is no match. Both inputs must be deduplicated.
    """
    is_late = F.col("recebido_em") > F.col("alterado_em") + F.expr(
        LATE_ARRIVAL_THRESHOLD
    )
    return (
        changes.join(billed_slips, SLIP_NUMBER, "left")
        .groupBy(_change_date(), "idcond")
        .agg(
            F.count("*").alias("alteracoes"),
            F.count_if(is_insert()).alias("emitidos"),
            F.count_if(is_delete()).alias("excluidos"),
            F.count_if(is_paid_after_change()).alias("pagamentos"),
            total("valorpagamento", where=is_paid_after_change()).alias("valor_pago"),
            F.count_if(is_late).alias("tardios"),
        )
    )


def _change_date() -> Column:
    return F.col("alterado_em").cast("date").alias("dia")


class DailyPostings(StreamingTable):
    """Materialized `aggregate_postings_by_day` output, incremented by each batch's unseen changes.

    A state table records the update in which each `seq` was first seen, so duplicates are dropped
    however late they arrive. Streaming `dropDuplicates` would shuffle all duplicates of a change
    to a single task.
    """

    def __init__(
        self, spark: SparkSession, lines: DataFrame, state_dir: str | None = None
    ):
        super().__init__(spark, state_dir)
        self._lines = lines
        self._billed = self.table("billed", slip_number_prefix())
        self._seen = self.table("seen", F.col("dia"))
        self._days = self.table("days", F.col("dia"))

    def load(self) -> None:
        self._billed.load(self._lines.select(SLIP_NUMBER, "idcond").dropna().distinct())

    def store(self, batch: DataFrame, update_id: int) -> None:
        changes = batch.distinct()
        arrivals = changes.select(
            _change_date(), "seq", F.lit(update_id).alias("update")
        )
        self._seen.add(arrivals, ["dia", "seq"], update_id, F.min)
        first_seen = self._seen.read_around(arrivals).where(
            F.col("update") == update_id
        )
        new_changes = changes.join(first_seen, "seq", "left_semi")
        postings = materialize(
            aggregate_postings_by_day(new_changes, self._billed.read_around(batch))
        )
        self._days.add(postings, ["dia", "idcond"], update_id)

    def read(self) -> DataFrame:
        return self._days.read()


@job
def stream_daily_postings(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Add newly arrived changes to the daily posting counts and return the updated counts."""
    postings = DailyPostings(spark, read_table(spark, data_dir, "contas"), state_dir)
    return postings.catch_up(read_table_stream(spark, data_dir, "boleto_alteracoes"))
