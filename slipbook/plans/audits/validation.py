"""Validate raw slips and split them into clean and quarantine tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.dates import VALID_DATE_RANGE, YEAR_MONTH_PATTERN
from slipbook.functions.slips import is_paid
from slipbook.operators.joins import join_lookup
from slipbook.schemas import SLIP_COLUMNS, SLIP_NUMBER
from slipbook.scratch import new_scratch_path
from slipbook.sinks.tables import VersionedTable
from slipbook.sources.tables import read_table

CLEAN = "limpos"
QUARANTINE = "quarentena"


def _build_violation_conditions() -> dict[str, Column]:
    month = F.col("mesreferencia")
    due_date = F.col("datavencimento")
    amount = F.col("valor")
    dates_in_range = due_date.between(*VALID_DATE_RANGE) & F.col(
        "datapagamento"
    ).between(*VALID_DATE_RANGE)
    return {
        "sem_numero": F.col(SLIP_NUMBER).isNull(),
        "numero_em_conflito": F.col("variants") > 1,
        "sem_situacao": F.col("situacao").isNull(),
        "mes_invalido": month.isNull() | ~month.rlike(YEAR_MONTH_PATTERN),
        "sem_vencimento": due_date.isNull(),
        "data_implausivel": ~dates_in_range,
        "valor_invalido": amount.isNull() | (amount <= 0),
        "pagamento_incompleto": is_paid() != F.col("valorpagamento").isNotNull(),
    }


def with_validation_errors(slips: DataFrame) -> DataFrame:
    """Add `motivos`, a comma-separated list of violated rules that is empty for valid slips.

    A slip number is in conflict if distinct rows share it. Exact duplicates are allowed.
    """
    conflicts = (
        slips.distinct()
        .groupBy(SLIP_NUMBER)
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") > 1)
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_violation_conditions().items()
        )
    )
    joined = join_lookup(slips, conflicts, SLIP_NUMBER, "left")
    return joined.select(*SLIP_COLUMNS, reasons.alias("motivos"))


def write_validated_slips(
    slips: DataFrame, table: VersionedTable
) -> tuple[DataFrame, DataFrame]:
    """Write the clean and quarantined slips, and return both as stored.

    They are two partitions of one table version, written in one pass and committed atomically.
    """
    destination = F.when(F.col("motivos") == "", CLEAN).otherwise(QUARANTINE)
    stored = table.commit(
        with_validation_errors(slips).withColumn("destino", destination),
        partition_by=["destino"],
    )
    clean = stored.where(F.col("destino") == CLEAN).select(*SLIP_COLUMNS)
    return clean, stored.where(F.col("destino") == QUARANTINE).drop("destino")


@job
def validate_slips(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantine tables, and return quarantined slips with their errors."""
    table = VersionedTable(
        spark, table_dir or new_scratch_path(spark, "validated-slips")
    )
    _, quarantine = write_validated_slips(read_table(spark, data_dir, "boleto"), table)
    return quarantine
