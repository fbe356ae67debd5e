"""Match control list entries to condominiums and merge updates from submitted workbooks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.functions.names import is_not_blank
from slipbook.operators.joins import join_lookup
from slipbook.plans.entries import match_condominiums_to_entries, read_entries
from slipbook.scratch import materialize, new_scratch_path
from slipbook.sinks.tables import VersionedTable
from slipbook.sources.control_workbooks import parse_control_workbooks, unusable_files
from slipbook.sources.tables import read_table

log = logging.getLogger(__name__)

MASTER_LIST = "controle"
UNUSABLE_TABLE = "inutilizaveis"


def get_entry_matches(condominiums: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry with its matching condominiums and the number of entries per name."""
    matches = match_condominiums_to_entries(condominiums, entries).withColumnRenamed(
        "condominio", "resumo"
    )
    entry_counts = matches.groupBy("resumo").agg(
        F.count_distinct("entrada").alias("entradas_do_nome")
    )
    match_type = (
        F.when(F.col("resumo").isNull(), "nenhum")
        .when(F.col("resumo") == F.col("entrada"), "exato")
        .otherwise("contido")
    )
    return (
        join_lookup(
            join_lookup(matches, entry_counts, "resumo"), entries, "entrada", "right"
        )
        .fillna(0, "entradas_do_nome")
        .select(
            "entrada", "idcond", "resumo", match_type.alias("tipo"), "entradas_do_nome"
        )
    )


def merge_control_list(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `master`, returning each name's active flag, source and change type.

    `updates` holds the workbook rows with their file modification times. The latest workbook takes
    precedence; the master list applies only to names absent from every workbook. Within one source,
    a name is active if any of its rows is active.
    """
    is_active = F.coalesce(F.bool_or("ativo"), F.lit(False))
    existing = (
        master.where(is_not_blank("condominio"))
        .groupBy("condominio")
        .agg(is_active.alias("was"))
    )
    latest_updates = (
        updates.where(is_not_blank("condominio"))
        .groupBy("condominio")
        .agg(F.max(F.struct("modificado_em", "arquivo", "ativo")).alias("newest"))
    )
    active_flag = F.coalesce("newest.ativo", "was")
    change_type = (
        F.when(F.col("was").isNull(), "novo")
        .when(F.col("was") != active_flag, "alterado")
        .otherwise("mantido")
    )
    return existing.join(latest_updates, "condominio", "full").select(
        "condominio",
        active_flag.alias("ativo"),
        F.coalesce("newest.arquivo", F.lit(MASTER_LIST)).alias("origem"),
        change_type.alias("mudanca"),
    )


@job
def match_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entry's exact and substring condominium matches, including unmatched entries."""
    return get_entry_matches(
        read_table(spark, data_dir, "condominios"), read_entries(spark, data_dir)
    )


@job
def merge_control_lists(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Upsert submitted workbooks into the master control list (last write wins) and store it.

    Unusable workbooks are recorded alongside it in the `inutilizaveis` table.
    """
    table_dir = table_dir or new_scratch_path(spark, "control-list")
    workbooks = read_table(spark, data_dir, "planilhas")
    parsed_rows = materialize(parse_control_workbooks(workbooks))
    unusable_table = VersionedTable(spark, f"{table_dir}/{UNUSABLE_TABLE}")
    if count := unusable_table.commit(unusable_files(parsed_rows)).count():
        log.warning("%d control workbooks are unusable: %s", count, unusable_table.path)
    updates = parsed_rows.join(workbooks.select("arquivo", "modificado_em"), "arquivo")
    merged = merge_control_list(read_table(spark, data_dir, "controle"), updates)
    return VersionedTable(spark, table_dir).commit(merged)
