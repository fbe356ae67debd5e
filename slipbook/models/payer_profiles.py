"""Segments units by payment behaviour."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slipbook.catalog import job
from slipbook.defaults import AS_OF
from slipbook.functions.slips import days_past_due, is_open, is_paid, payment_delay
from slipbook.plans.ledger import read_ledger
from slipbook.schemas import UNIT_KEY
from slipbook.scratch import materialize

FEATURES = ["parte_atrasada", "parte_aberta", "atraso"]
MAX_DELAY_DAYS = 90


def build_payment_features(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute `FEATURES` per unit, scaled to [0, 1]: late rate, open rate and mean delay."""
    days_late = F.coalesce(payment_delay(), days_past_due(as_of))
    clipped_delay = F.greatest(F.lit(0), F.least(days_late, F.lit(MAX_DELAY_DAYS)))
    return (
        ledger.where((F.col("datavencimento") < as_of) & (is_open() | is_paid()))
        .groupBy(*UNIT_KEY)
        .agg(
            (F.count_if(clipped_delay > 0) / F.count("*")).alias("parte_atrasada"),
            (F.count_if(is_open()) / F.count("*")).alias("parte_aberta"),
            (F.avg(clipped_delay) / MAX_DELAY_DAYS).alias("atraso"),
        )
    )


def with_segment(unit_features: DataFrame, n_segments: int, seed: int = 0) -> DataFrame:
    """Add the k-means segment `segmento`, numbered from 1 in ascending order of mean delay.

    If k-means leaves a cluster empty, it is refilled from a cluster with multiple distinct points.
    The result has fewer segments only if there are fewer distinct feature vectors.
    """
    points = materialize(unit_features).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    if points.isEmpty():
        return unit_features.withColumn("segmento", F.lit(None).cast("int"))
    kmeans = KMeans(k=n_segments, seed=seed, tol=1e-3, predictionCol="cluster")
    clustered = kmeans.fit(points).transform(points)

    clusters = _summarise_clusters(clustered)
    while len(clusters) < n_segments and (
        splittable := [c for c in clusters if c.low != c.high]
    ):
        should_reassign = F.array(*FEATURES) == F.lit(splittable[0].high)
        new_cluster_id = max(cluster.cluster for cluster in clusters) + 1
        clustered = clustered.withColumn(
            "cluster",
            F.when(should_reassign, new_cluster_id).otherwise(F.col("cluster")),
        )
        clusters = _summarise_clusters(clustered)

    segment = F.array_position(
        F.lit([cluster.cluster for cluster in clusters]), F.col("cluster")
    )
    return clustered.select(
        *unit_features.columns, segment.cast("int").alias("segmento")
    )


def _summarise_clusters(clustered: DataFrame) -> list[Row]:
    """Collect the min and max point of each non-empty cluster, sorted by ascending mean delay."""
    point = F.array(*FEATURES)
    clusters = clustered.groupBy("cluster").agg(
        F.avg("atraso").alias("delay"),
        F.min(point).alias("low"),
        F.max(point).alias("high"),
    )
    return sorted(clusters.collect(), key=lambda cluster: (cluster.delay, cluster.low))


@job
def segment_units(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, segments: int = 4
) -> DataFrame:
    """Return each unit's payment features and segment, from punctual to chronically late."""
    return with_segment(
        build_payment_features(read_ledger(spark, data_dir), as_of), segments
    )
