"""Streaming payment tracking: first payments of newly issued slips, and payment reversals.

Both depend on the order of a slip's changes, which late-arriving data can alter. The changes are
therefore persisted, and each batch recomputes the affected slips. Change history is stored in a
table rather than in per-key streaming state, so a hot key never has to fit into a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.changes import is_insert, is_update, is_paid_after_change
from slipbook.functions.slips import is_paid, slip_number_prefix
from slipbook.operators.temporal import find_first_event_in_window
from slipbook.plans.changes.versions import with_version_number
from slipbook.schemas import SLIP_NUMBER
from slipbook.scratch import materialize
from slipbook.streaming.base import StreamingTable, read_table_stream

PAYMENT_TERM = "INTERVAL 720 HOURS"


def find_payment_reversals(changes: DataFrame) -> DataFrame:
    """Return the changes that reverse a payment (`estorno`) or correct its amount (`correcao`).

    `changes` must be deduplicated.
    """
    versioned_changes = with_version_number(changes)
    previous_payments = versioned_changes.where(is_paid_after_change()).select(
        SLIP_NUMBER,
        (F.col("versao") + 1).alias("versao"),
        F.col("seq").alias("seq_anterior"),
        F.col("valorpagamento").alias("valor_anterior"),
    )
    amount_changed = ~F.col("valorpagamento").eqNullSafe(F.col("valor_anterior"))
    return (
        versioned_changes.join(previous_payments, [SLIP_NUMBER, "versao"])
        .select(
            "seq",
            SLIP_NUMBER,
            "alterado_em",
            F.when(~is_paid_after_change(), "estorno")
            .when(amount_changed, "correcao")
            .alias("tipo"),
            "seq_anterior",
            "valor_anterior",
            F.col("valorpagamento").alias("valor_novo"),
        )
        .dropna(subset="tipo")
    )


def find_first_payments(changes: DataFrame) -> DataFrame:
    """Match each slip issuance to the first payment posted within the payment term, if any.

    `changes` must be deduplicated.
    """
    issuances = changes.where(is_insert())
    payments = changes.where(is_update() & is_paid())
    join_key = F.col(SLIP_NUMBER).alias("key")
    event_time = F.col("alterado_em")
    matches = find_first_event_in_window(
        issuances.select(
            join_key,
            "seq",
            event_time.alias("since"),
            _payment_deadline(event_time).alias("until"),
        ),
        payments.select(join_key, "seq", event_time.alias("time")),
    )
    payment_details = payments.select(
        F.col("seq").alias("event_seq"), event_time.alias("pago_em"), "valorpagamento"
    )
    return (
        issuances.select("seq", SLIP_NUMBER, event_time.alias("emitido_em"))
        .join(matches.join(payment_details, "event_seq"), "seq", "left")
        .drop("event_seq")
    )


def _payment_deadline(issued_at: Column) -> Column:
    return issued_at + F.expr(PAYMENT_TERM)


class _SlipHistoryTable(StreamingTable):
    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self._changes = self.table("changes", slip_number_prefix())
        self._results = self.table("results", slip_number_prefix())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=SLIP_NUMBER).select(
            "seq",
            "operacao",
            "alterado_em",
            SLIP_NUMBER,
            "datapagamento",
            "valorpagamento",
        )

    def _histories_touched_by(self, batch: DataFrame, update_id: int) -> DataFrame:
        """Upsert the batch and return the full, deduplicated change history of its slips."""
        self._changes.replace(
            batch.select(SLIP_NUMBER, "seq"), batch.distinct(), update_id
        )
        return self._changes.read(scope=batch.select(SLIP_NUMBER))


class ReversalAlerts(_SlipHistoryTable):
    """Materialized `find_payment_reversals` output. Late changes can add or retract alerts."""

    def store(self, batch: DataFrame, update_id: int) -> None:
        alerts = find_payment_reversals(self._histories_touched_by(batch, update_id))
        self._results.replace(batch.select(SLIP_NUMBER), alerts, update_id)

    def read(self) -> DataFrame:
        return self._results.read()


class IssuedSlips(_SlipHistoryTable):
    """Materialized `find_first_payments` output with a status (`estado`): paid, expired or pending.

    Expiry is evaluated at read time against the latest stored event time, so advancing event time
    does not require rewriting any rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self._clock = self.table("clock", F.lit(0))

    def store(self, batch: DataFrame, update_id: int) -> None:
        histories = materialize(self._histories_touched_by(batch, update_id))
        self._results.replace(
            batch.select(SLIP_NUMBER), find_first_payments(histories), update_id
        )
        self._clock.add(
            batch.agg(F.max("alterado_em").alias("now")), [], update_id, F.max
        )

    def read(self) -> DataFrame:
        is_expired = self._clock.read().scalar() > _payment_deadline(
            F.col("emitido_em")
        )
        status = (
            F.when(F.col("pago_em").isNotNull(), "pago")
            .when(is_expired, "expirado")
            .otherwise("aguardando")
        )
        return self._results.read().withColumn("estado", status)


@job
def stream_issue_to_payment(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Match newly issued slips to their first payment, and flag those unpaid after thirty days."""
    changes = read_table_stream(spark, data_dir, "boleto_alteracoes")
    return IssuedSlips(spark, state_dir).catch_up(changes)


@job
def stream_payment_reversals(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each payment that is later reversed or corrected; return all alerts."""
    changes = read_table_stream(spark, data_dir, "boleto_alteracoes")
    return ReversalAlerts(spark, state_dir).catch_up(changes)
