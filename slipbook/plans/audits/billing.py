"""Billing audits for missing months, duplicate charges and amount outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.dates import month_index
from slipbook.functions.slips import is_open, is_paid
from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import compute_lower_medians
from slipbook.plans.ledger import read_ledger, aggregate_by_unit_month
from slipbook.schemas import SLIP_NUMBER, UNIT_KEY
from slipbook.scratch import materialize

OUTLIER_FACTOR = 5
MIN_SLIPS_FOR_MEDIAN = 5


def find_billing_gaps(ledger: DataFrame) -> DataFrame:
    """Find each range of unbilled months between two billed months of a unit."""
    next_billed_month = F.lead("mes").over(Window.partitionBy(*UNIT_KEY).orderBy("mes"))
    return (
        aggregate_by_unit_month(ledger)
        .withColumn("next", next_billed_month)
        .select(
            *UNIT_KEY,
            F.add_months("mes", 1).alias("inicio"),
            F.add_months("next", -1).alias("fim"),
            (month_index("next") - month_index("mes") - 1).alias("meses"),
            F.col("valor").alias("valor_anterior"),
        )
        .where(F.col("meses") > 0)
    )


def find_duplicate_charges(ledger: DataFrame) -> DataFrame:
    """Find charges with the same unit, billing month and amount but different slip numbers."""
    charge_key = [*UNIT_KEY, "mesreferencia", "valor"]
    return (
        ledger.dropna(subset=["mesreferencia", "valor"])
        .groupBy(*charge_key, SLIP_NUMBER)
        .agg(F.bool_or(is_paid()).alias("paid"), F.bool_or(is_open()).alias("open"))
        .groupBy(*charge_key)
        .agg(
            F.count("*").alias("boletos"),
            F.count_if("paid").alias("pagos"),
            F.count_if("open").alias("abertos"),
            F.min(SLIP_NUMBER).alias("primeiro"),
            F.max(SLIP_NUMBER).alias("ultimo"),
        )
        .where(F.col("boletos") > 1)
    )


def find_amount_outliers(ledger: DataFrame) -> DataFrame:
    """Find slips above five times, or below one fifth of, their unit's median amount.

    A unit can only have outliers if its maximum exceeds five times its minimum, so other units are
    filtered out before the sort.
    """
    amount, median = F.col("valor"), F.col("mediana")
    slips = materialize(
        ledger.where(amount.isNotNull()).select(
            *UNIT_KEY, SLIP_NUMBER, "datavencimento", "valor"
        )
    )
    candidate_units = (
        slips.groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("slips"),
            F.min(amount).alias("low"),
            F.max(amount).alias("high"),
        )
        .where(F.col("slips") >= MIN_SLIPS_FOR_MEDIAN)
        .where(F.col("high") > F.col("low") * OUTLIER_FACTOR)
    )
    slips = join_lookup(slips, candidate_units.select(*UNIT_KEY), UNIT_KEY, "left_semi")
    medians = compute_lower_medians(slips, "valor", UNIT_KEY).withColumnRenamed(
        "valor", "mediana"
    )
    outlier_type = F.when(amount > median * OUTLIER_FACTOR, "alto").when(
        amount * OUTLIER_FACTOR < median, "baixo"
    )
    return (
        join_lookup(slips, medians.where(median > 0), UNIT_KEY)
        .withColumn("tipo", outlier_type)
        .where(F.col("tipo").isNotNull())
    )


def audit_sample(ledger: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of up to `size` slip numbers per condominium.

    The slips with the lowest seeded hashes are selected. Spark applies the limit before the
    shuffle, which avoids a full sort of large condominiums.
    """
    population = ledger.select("idcond", SLIP_NUMBER).distinct()
    population_sizes = population.groupBy("idcond").agg(F.count("*").alias("populacao"))
    sample_hash = F.xxhash64(F.lit(seed), "idcond", SLIP_NUMBER)
    sample_rank = F.row_number().over(
        Window.partitionBy("idcond").orderBy(sample_hash, SLIP_NUMBER)
    )
    return (
        population.withColumn("ordem", sample_rank)
        .where(F.col("ordem") <= size)
        .join(population_sizes, "idcond")
        .select("idcond", "ordem", "populacao", SLIP_NUMBER)
    )


@job
def audit_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each unit's monthly billing."""
    return find_billing_gaps(read_ledger(spark, data_dir))


@job
def audit_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charges billed to a unit more than once under different slip numbers."""
    return find_duplicate_charges(read_ledger(spark, data_dir))


@job
def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slip amounts far enough from the unit's median to suggest a data entry error."""
    return find_amount_outliers(read_ledger(spark, data_dir))


@job
def sample_slips_for_audit(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each condominium's slips for manual review."""
    return audit_sample(read_ledger(spark, data_dir, [SLIP_NUMBER]), size, seed)
