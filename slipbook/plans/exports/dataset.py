"""Export the slip detail as a Parquet dataset, for entries that are too large for a workbook."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.money import total
from slipbook.plans.entries import read_entries
from slipbook.plans.reports.per_entry import build_ranked_slip_detail
from slipbook.scratch import new_scratch_path, workspace
from slipbook.sinks.tables import VersionedTable
from slipbook.sources.tables import read_billing

DEFAULT_BUCKETS = 16


class DetailDataset:
    """A published slip detail dataset that supports reading one entry without a full scan.

    Rows are partitioned by a hash bucket of the entry name (`lote`) and sorted by name within
    files, so readers can skip data using Parquet statistics. Hashing keeps arbitrary names out of
    paths and stops the file count from growing with the number of entries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def publish(self, detail: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
        """Atomically replace the dataset. Skewed entries are split across write tasks and files."""
        bucketed = (
            detail.withColumn("lote", _bucket(F.col("entrada"), buckets))
            .hint("rebalance", "lote")
            .sortWithinPartitions("lote", "entrada", "posicao")
        )
        self._table.commit(bucketed, partition_by=["lote"], notes={"buckets": buckets})

    def read(self, entry: str | None = None) -> DataFrame:
        """Read the published rows for `entry`, or for all entries if it is None."""
        version = self._table.latest()
        detail = self._table.read(version)
        if entry is not None:
            bucket_id = _bucket(F.lit(entry), version.notes["buckets"])
            detail = detail.where(
                (F.col("lote") == bucket_id) & (F.col("entrada") == entry)
            )
        return detail.drop("lote")


def _bucket(entry: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(buckets))


def compute_detail_totals(detail: DataFrame) -> DataFrame:
    """Compute the slip detail's row count, unit count and total amounts per entry and status."""
    return detail.groupBy("entrada", "status").agg(
        F.count("*").alias("registros"),
        F.count_distinct("unidade").alias("unidades"),
        total("valor").alias("valor"),
        total("valorpagamento").alias("valorpagamento"),
    )


@job
def publish_detail_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    table_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Publish the slip detail by entry and return control totals for the stored data.

    Without `table_dir`, this is a trial run in the shared scratch directory. It publishes twice, so
    the totals also show that republishing overwrites the previous version. The detail is computed
    only once: the second publish reuses the rows written by the first.
    """
    dataset = DetailDataset(spark, table_dir or new_scratch_path(spark, "slip-detail"))
    billing = read_billing(spark, data_dir)
    entries = read_entries(spark, data_dir)
    with workspace(spark) as store:
        dataset.publish(
            build_ranked_slip_detail(billing, entries, store=store), buckets
        )
    if not table_dir:
        dataset.publish(dataset.read(), buckets)
    return compute_detail_totals(dataset.read())
