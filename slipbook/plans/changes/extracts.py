"""Derive a change log by diffing two extracts, for databases without change data capture."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import LATER_EXTRACT_TIME
from slipbook.functions.changes import DELETE, INSERT, UPDATE
from slipbook.functions.dates import timestamp_ntz_literal
from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import with_running_sums
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER
from slipbook.sources.tables import read_table


def diff_extracts(
    earlier: DataFrame, later: DataFrame, changed_at: datetime, last_seq: int = 0
) -> DataFrame:
    """Diff the distinct slips of two extracts into change records timestamped `changed_at`.

    A slip number whose rows differ yields an insert or update for each of its rows in `later`, or
    a single delete. Slips with a null number are compared on all columns and are only inserted or
    deleted. These rows, and those whose number has multiple slips, are flagged `em_conflito`: a
    merge on slip number cannot apply them all, so they need manual review. Sequence numbers start
    at `last_seq + 1`.
    """
    combined = earlier.withColumn("is_later", F.lit(False)).unionByName(
        later.withColumn("is_later", F.lit(True))
    )
    in_earlier = F.col("before")
    in_later = F.col("after")
    distinct_slips = combined.groupBy(*SLIP_COLUMNS).agg(
        F.bool_or(~F.col("is_later")).alias("before"),
        F.bool_or("is_later").alias("after"),
    )
    null_key_changes = distinct_slips.where(
        F.col(SLIP_NUMBER).isNull() & (in_earlier != in_later)
    ).withColumns(
        {
            "operacao": F.when(in_later, INSERT).otherwise(DELETE),
            "em_conflito": F.lit(True),
        }
    )
    changes = _diff_by_slip_number(distinct_slips).unionByName(
        null_key_changes, allowMissingColumns=True
    )
    return with_running_sums(changes, {"place": F.lit(1)}, [], SLIP_COLUMNS).select(
        (F.col("place") + last_seq).alias("seq"),
        "operacao",
        timestamp_ntz_literal(changed_at).alias("alterado_em"),
        timestamp_ntz_literal(changed_at).alias("recebido_em"),
        *SLIP_COLUMNS,
        "em_conflito",
    )


def _diff_by_slip_number(distinct_slips: DataFrame) -> DataFrame:
    in_earlier = F.col("before")
    in_later = F.col("after")
    operation = (
        F.when(~F.bool_or(in_earlier), INSERT)
        .when(F.bool_or(in_later), UPDATE)
        .otherwise(DELETE)
    )
    changed_keys = (
        distinct_slips.dropna(subset=SLIP_NUMBER)
        .groupBy(SLIP_NUMBER)
        .agg(
            F.bool_or(in_earlier != in_later).alias("differs"),
            operation.alias("operacao"),
            (F.count_if(in_later) > 1).alias("em_conflito"),
        )
        .where("differs")
    )
    deletes = changed_keys.where(F.col("operacao") == DELETE)
    upserts = join_lookup(distinct_slips.where(in_later), changed_keys, SLIP_NUMBER)
    return upserts.unionByName(deletes, allowMissingColumns=True)


@job
def derive_slip_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_dir: str | None = None,
    run_time: datetime = LATER_EXTRACT_TIME,
    last_seq: int = 0,
) -> DataFrame:
    """Build a change log of the slips inserted, updated and deleted since an earlier extract.

    Compares the `boleto` table in `earlier_dir` with the one in `data_dir`. Without `earlier_dir`,
    both extracts are read from `data_dir`, the later one from `boleto_posterior`.
    """
    earlier = read_table(spark, earlier_dir or data_dir, "boleto")
    later = read_table(spark, data_dir, "boleto" if earlier_dir else "boleto_posterior")
    return diff_extracts(earlier, later, run_time, last_seq)
