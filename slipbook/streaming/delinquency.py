"""Delinquent units, updated incrementally from the slip change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.changes import is_delete
from slipbook.functions.money import total
from slipbook.functions.slips import is_open, slip_number_prefix
from slipbook.operators.joins import join_lookup
from slipbook.plans.changes.merge import get_latest_changes
from slipbook.plans.ledger import filter_to_registered_units
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER, UNIT_KEY
from slipbook.scratch import materialize
from slipbook.sources.tables import BillingTables, read_billing
from slipbook.streaming.base import StreamingTable, read_table_stream

_UNIT_SLIP_KEY = [*UNIT_KEY, SLIP_NUMBER]


class StreamingDebtors(StreamingTable):
    """Units with open slips, initialized from an extract and updated from the change stream.

    Streaming state tracks the latest change for each slip. Debts are stored per unit and slip
    number, so each batch only reaggregates the units whose slips changed.
    """

    is_stateful = True

    def __init__(
        self, spark: SparkSession, billing: BillingTables, state_dir: str | None = None
    ):
        super().__init__(spark, state_dir)
        self._billing = billing
        self._lines = self.table("lines", slip_number_prefix())
        self._debts = self.table("debts", F.struct(*UNIT_KEY))
        self._debtors = self.table("debtors", F.struct(*UNIT_KEY))

    def load(self) -> None:
        self._lines.load(
            filter_to_registered_units(self._billing.lines.distinct(), self._billing)
        )
        open_slips = self._billing.slips.where(is_open()).distinct()
        self._debts.load(
            _debts(join_lookup(self._lines.read(), open_slips, SLIP_NUMBER))
        )
        self._debtors.load(_debtors(self._debts.read()))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_changes(stream.select(*SLIP_COLUMNS, "seq", "operacao"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        unit_changes = materialize(
            join_lookup(self._lines.read_around(batch), batch, SLIP_NUMBER)
        )
        open_debts = _debts(unit_changes.where(is_open() & ~is_delete()))
        self._debts.replace(unit_changes.select(*_UNIT_SLIP_KEY), open_debts, batch_id)
        affected_units = unit_changes.select(*UNIT_KEY)
        self._debtors.replace(
            affected_units, _debtors(self._debts.read(affected_units)), batch_id
        )

    def read(self) -> DataFrame:
        return self._debtors.read()


def _debts(open_slips: DataFrame) -> DataFrame:
    return open_slips.groupBy(*_UNIT_SLIP_KEY).agg(
        F.count("*").alias("boletos"),
        total("valor").alias("valor"),
        F.min("datavencimento").alias("datavencimento"),
    )


def _debtors(debts: DataFrame) -> DataFrame:
    return debts.groupBy(*UNIT_KEY).agg(
        F.sum("boletos").alias("boletos"),
        total("valor").alias("valor"),
        F.min("datavencimento").alias("vencimento_mais_antigo"),
    )


@job
def stream_delinquent_units(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Apply new slip changes and return the updated table of delinquent units."""
    debtors = StreamingDebtors(spark, read_billing(spark, data_dir), state_dir)
    return debtors.catch_up(read_table_stream(spark, data_dir, "boleto_alteracoes"))
