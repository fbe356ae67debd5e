"""Fuzzy name matching to detect control list typos and duplicate condominium registrations."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.operators.components import with_component
from slipbook.operators.joins import join_lookup
from slipbook.operators.similarity import build_one_edit_edges, edit_distance_join
from slipbook.plans.entries import read_entries
from slipbook.scratch import materialize
from slipbook.sources.tables import read_table
from slipbook.tasks import Batches, map_batches, repartition_across_cores


def entry_corrections(
    condominiums: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest the closest name within `max_distance` edits for each entry with no exact match.

    Edit distance ignores case and surrounding spaces. Ties are broken by the sort order of the
    original names.
    """
    names = condominiums.select("resumo").dropna().distinct()
    normalized_names = names.groupBy(F.lower(F.trim("resumo")).alias("text")).agg(
        F.count("*").alias("names"), F.min("resumo").alias("resumo")
    )
    unmatched = materialize(
        entries.join(
            names, F.col("entrada") == F.col("resumo"), "left_anti"
        ).withColumn("probe", F.lower(F.trim("entrada")))
    )
    candidates = edit_distance_join(
        unmatched.select("probe").distinct(), normalized_names, max_distance
    )
    best_matches = (
        join_lookup(candidates, normalized_names, "text")
        .groupBy("probe")
        .agg(
            F.min(F.struct("distance", "resumo")).alias("best"),
            F.sum("names").alias("names"),
        )
    )
    return join_lookup(unmatched, best_matches, "probe", "left").select(
        "entrada",
        F.col("best.resumo").alias("sugestao"),
        F.col("best.distance").alias("distancia"),
        F.zeroifnull("names").alias("candidatos"),
    )


def cluster_similar_names(condominiums: DataFrame) -> DataFrame:
    """Cluster names into connected components, with edges between names one edit apart.

    Case, accents, Unicode normalization form and surrounding spaces are ignored.
    """
    names = condominiums.select("resumo").dropna().distinct()
    normalized_names = materialize(
        map_batches(
            repartition_across_cores(names, "resumo"),
            _strip_accents,
            "resumo string, text string",
        )
        .withColumn("text", F.trim(F.lower("text")))
        .withColumn("node", F.sha2("text", 256))
    )
    edges = build_one_edit_edges(normalized_names.select("node", "text").distinct())
    members = materialize(
        with_component(normalized_names.drop("text"), edges).drop("node")
    )
    clusters = (
        condominiums.join(members, "resumo")
        .groupBy("component")
        .agg(
            F.min("resumo").alias("grupo"),
            F.count_distinct("resumo").alias("nomes"),
            F.count_distinct("idcond").alias("condominios"),
        )
    )
    return join_lookup(members, clusters, "component").drop("component")


def _strip_accents(batches: Batches) -> Batches:
    """Append the unaccented name as `text`. Spark has no built-in Unicode decomposition."""
    for batch in batches:
        decomposed = (
            unicodedata.normalize("NFD", name) for name in batch["resumo"].to_pylist()
        )
        unaccented = [
            "".join(c for c in name if unicodedata.category(c) != "Mn")
            for name in decomposed
        ]
        yield batch.append_column("text", pa.array(unaccented, pa.string()))


@job
def suggest_entry_corrections(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the intended condominium for each entry that the portfolio reports silently skip."""
    condominiums = read_table(spark, data_dir, "condominios")
    return entry_corrections(condominiums, read_entries(spark, data_dir), max_distance)


@job
def cluster_condominium_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate names that likely refer to the same condominium."""
    return cluster_similar_names(read_table(spark, data_dir, "condominios"))
