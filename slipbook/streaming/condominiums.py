"""Per-condominium metrics, updated incrementally as slip extract files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.slips import slip_number_prefix
from slipbook.plans.entries import get_listed_condominiums, read_entries
from slipbook.plans.ledger import get_named_lines
from slipbook.plans.reports import portfolio
from slipbook.scratch import materialize
from slipbook.sources.tables import BillingTables, read_billing
from slipbook.streaming.base import StreamingTable, read_table_stream


class StreamingCondominiumTotals(StreamingTable):
    """The portfolio report's condominium totals over all slips processed so far.

    Each batch is merged into stored per-unit metrics, which allow exact distinct unit counts. Only
    the condominiums affected by the batch are reaggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        billing: BillingTables,
        entries: DataFrame,
        state_dir: str | None = None,
    ):
        super().__init__(spark, state_dir)
        self._billing = billing
        self._listed = get_listed_condominiums(billing.condominiums, entries)
        self._lines = self.table("lines", slip_number_prefix())
        self._units = self.table("units", F.col("condominio"))
        self._totals = self.table("condominiums", F.col("condominio"))

    def load(self) -> None:
        self._lines.load(get_named_lines(self._billing, self._listed))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_metrics = materialize(
            portfolio.aggregate_line_metrics(batch, self._lines.read_around(batch))
        )
        self._units.add(batch_metrics, portfolio.NAMED_UNIT_KEY, batch_id)
        affected_condominiums = batch_metrics.select("condominio")
        totals = portfolio.compute_condominium_totals(
            self._units.read(affected_condominiums)
        )
        self._totals.replace(affected_condominiums, totals, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()


@job
def stream_condominium_summary(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Process new slip extract files and return the updated condominium totals."""
    billing = read_billing(spark, data_dir)
    entries = read_entries(spark, data_dir)
    totals = StreamingCondominiumTotals(spark, billing, entries, state_dir)
    return totals.catch_up(read_table_stream(spark, data_dir, "boleto"))
