"""Read the control list and match its entries to condominiums.

An entry (`entrada`) is an active name in the control list. Entries match condominiums by name,
not by ID, and names are matched literally, with no wildcards or special characters.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.functions.names import ignoring_case, is_not_blank
from slipbook.operators.joins import (
    count_distinct_rows,
    join_on_substring,
    join_lookup,
    clear_partitioning,
)
from slipbook.sources.tables import read_table

MatchMode = Literal["contains", "exact"]


def get_active_entries(control: DataFrame) -> DataFrame:
    """Return the distinct, non-blank active names in the control list as `entrada`."""
    return (
        control.where(F.col("ativo") & is_not_blank("condominio"))
        .select(F.col("condominio").alias("entrada"))
        .distinct()
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active entries from the control table in `data_dir`."""
    return get_active_entries(read_table(spark, data_dir, "controle"))


def deduplicate_condominiums(condominiums: DataFrame) -> DataFrame:
    """Return distinct (`idcond`, `condominio`) pairs with their row count in `copies`."""
    return count_distinct_rows(
        condominiums.select("idcond", F.col("resumo").alias("condominio"))
    )


def get_listed_condominiums(
    condominiums: DataFrame, entries: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the rows of `deduplicate_condominiums` whose full name matches an entry.

    With `ignore_case`, matching ignores case and trailing spaces. Names are returned as stored.
    """
    normalize = ignoring_case if ignore_case else F.col
    names = deduplicate_condominiums(condominiums).withColumn(
        "folded", normalize("condominio")
    )
    entry_keys = entries.select(normalize("entrada").alias("folded"))
    return join_lookup(names, entry_keys, "folded", "left_semi").drop("folded")


def match_condominiums_to_entries(
    condominiums: DataFrame,
    entries: DataFrame,
    match: MatchMode = "contains",
    ignore_case: bool = False,
) -> DataFrame:
    """Return the rows of `deduplicate_condominiums`, once per matching `entrada`.

    Uses substring matching by default, so the entry "Solar" also matches "Solar Norte".
    """
    names = deduplicate_condominiums(condominiums)
    if match == "exact":
        normalize = ignoring_case if ignore_case else F.col
        matches = names.join(
            clear_partitioning(entries), normalize("condominio") == normalize("entrada")
        )
    elif match == "contains":
        normalize = F.lower if ignore_case else F.col
        matches = join_on_substring(
            names, normalize("condominio"), entries, normalize("entrada")
        )
    else:
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    return matches.select("entrada", *names.columns)
