"""Exact edit-distance matching without a cross join.

Two strings within edit distance k can be made equal by deleting at most k characters from each, so
candidate pairs can be found with an equi-join on their deletion variants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipbook.operators.joins import join_lookup, never_broadcast
from slipbook.scratch import materialize
from slipbook.tasks import repartition_across_cores

SEGMENT_LENGTH = 32


def build_one_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) that connect nodes whose `text` values are at most one edit apart.

    Each text gets a blocking key for every way to replace a character with a wildcard or insert
    one. Texts in a block are all within one edit of each other, so linking each to the minimum
    `node` is enough. Texts must be distinct, which bounds block size by the size of the alphabet.
    """
    text, position = F.col("text"), F.col("place")
    variants = F.array_distinct(F.array(text, _delete_char_at(text, position)))
    min_node = F.min("node").over(Window.partitionBy("place", "rest"))
    return (
        repartition_across_cores(nodes, "node")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        .withColumn("rest", F.explode(variants))
        .select("node", "place", F.unhex(F.sha2("rest", 256)).alias("rest"))
        .select(F.col("node").alias("a"), min_node.alias("b"))
    )


def edit_distance_join(
    probes: DataFrame, texts: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (`probe`, `text`) pairs with a Levenshtein `distance` of at most `max_distance`.

    If two strings match, their segments at the same positions also share a deletion variant.
    Variants are therefore generated per segment, which keeps their count linear in string length.
    Each probe joins on its most selective segment, so a long common prefix or suffix does not
    produce extra candidates. Candidates are then verified against the full strings.
    """
    probe_keys = _build_deletion_keys(probes, "probe", max_distance)
    text_keys = _build_deletion_keys(
        texts, "text", max_distance, overhang=max_distance
    ).drop("stretch")
    distinct_probe_keys = never_broadcast(probe_keys.select("key").distinct())
    matched_keys = materialize(
        join_lookup(text_keys, distinct_probe_keys, "key", "left_semi")
    )
    key_counts = matched_keys.groupBy("key").agg(F.count("*").alias("crowd"))
    most_selective_keys = (
        join_lookup(never_broadcast(probe_keys), key_counts, "key", "left")
        .groupBy("probe", "stretch")
        .agg(
            F.zeroifnull(F.sum("crowd")).alias("crowd"),
            F.collect_set(F.when(F.col("crowd") > 0, F.col("key"))).alias("keys"),
        )
        .groupBy("probe")
        .agg(F.explode(F.min_by("keys", F.struct("crowd", "stretch"))).alias("key"))
    )
    return (
        never_broadcast(most_selective_keys)
        .join(matched_keys, "key")
        .select(
            "probe",
            "text",
            F.levenshtein("probe", "text", max_distance).alias("distance"),
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _build_deletion_keys(
    rows: DataFrame, column: str, max_deletions: int, overhang: int = 0
) -> DataFrame:
    """Hash every variant of each string segment with up to `max_deletions` characters deleted.

    `overhang` adds the empty trailing segment needed to match a probe that many characters longer.
    """
    last_segment = F.floor((F.length(column) + overhang) / SEGMENT_LENGTH).cast("int")
    start = F.col("stretch") * SEGMENT_LENGTH + 1
    variants = (
        repartition_across_cores(rows.select(column), column)
        .select(column, F.explode(F.sequence(F.lit(0), last_segment)).alias("stretch"))
        .withColumn("variant", F.substring(column, start, SEGMENT_LENGTH))
        .withColumn("place", F.lit(1))
    )
    for _ in range(max_deletions):
        positions = F.sequence("place", F.length("variant") + 1)
        variants = variants.withColumn("place", F.explode(positions)).withColumn(
            "variant", _delete_char_at(F.col("variant"), F.col("place"))
        )
    return variants.select(
        column, "stretch", F.xxhash64("stretch", "variant").alias("key")
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at `position`, leaving `text` unchanged if that is past its end."""
    return F.overlay(text, F.lit(""), position, 1)
