"""Column profiling and referential integrity checks for the source tables."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.schemas import BILLING_TABLES, SLIP_NUMBER, UNIT_KEY
from slipbook.sources.tables import read_table

KEY_RELATIONSHIPS = (
    ("boleto", "contas", [SLIP_NUMBER]),
    ("contas", "boleto", [SLIP_NUMBER]),
    ("contas", "condominios", ["idcond"]),
    ("lojas", "condominios", ["idcond"]),
    ("contas", "lojas", UNIT_KEY),
    ("lojas", "contas", UNIT_KEY),
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts and top value frequency in one scan."""
    columns = df.columns
    frequencies = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns)).alias(
            "_column"
        ),
        F.count("*").alias("_rows"),
    )

    def build_profile(name: str) -> Column:
        is_current_column = F.col("_column") == name
        row_count = F.col("_rows")
        return F.struct(
            F.lit(name).alias("coluna"),
            _count(row_count, where=is_current_column).alias("linhas"),
            _count(row_count, where=is_current_column & F.col(name).isNull()).alias(
                "nulos"
            ),
            F.count(name).alias("distintos"),
            F.zeroifnull(F.max(F.when(F.col(name).isNotNull(), row_count))).alias(
                "maior_frequencia"
            ),
        )

    return frequencies.select(F.inline(F.array(*map(build_profile, columns))))


def check_referential_integrity(
    tables: Mapping[str, DataFrame], source: str, target: str, join_keys: list[str]
) -> DataFrame:
    """Return a single row counting the `source` rows by their number of matches in `target`.

    Both sides are counted per join key instead of being joined. The table names are sorted so that
    Spark can reuse the shuffle for both directions of a relationship.
    """
    table_names = sorted((source, target))
    tagged_keys = (
        tables[name].select(*join_keys, F.lit(name).alias("side"))
        for name in table_names
    )
    key_counts = (
        reduce(DataFrame.unionByName, tagged_keys)
        .groupBy(*join_keys)
        .agg(*(F.count_if(F.col("side") == name).alias(name) for name in table_names))
    )
    source_count = F.col(source)
    target_count = F.col(target)
    has_key = reduce(operator.and_, (F.col(name).isNotNull() for name in join_keys))
    return key_counts.agg(
        F.lit(source).alias("origem"),
        F.lit(target).alias("destino"),
        F.zeroifnull(F.sum(source_count)).alias("linhas"),
        _count(source_count, where=~has_key).alias("chave_nula"),
        _count(source_count, where=has_key & (target_count == 0)).alias("sem_par"),
        _count(source_count, where=has_key & (target_count == 1)).alias("um_par"),
        _count(source_count, where=has_key & (target_count > 1)).alias("varios_pares"),
        _count(source_count * target_count, where=has_key).alias("linhas_juncao"),
    )


def _count(row_count: Column, where: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(where, row_count)))


@job
def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the billing and control tables."""
    profiles = (
        profile_columns(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("tabela"), "*"
        )
        for table in (*BILLING_TABLES, "controle")
    )
    return reduce(DataFrame.unionByName, profiles)


@job
def audit_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each join between the billing tables drops, keeps or fans out."""
    tables = {table: read_table(spark, data_dir, table) for table in BILLING_TABLES}
    checks = (
        check_referential_integrity(tables, *relation) for relation in KEY_RELATIONSHIPS
    )
    return reduce(DataFrame.unionByName, checks)
