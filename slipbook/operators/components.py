"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipbook.operators.joins import join_lookup
from slipbook.scratch import materialize
from slipbook.tasks import estimate_task_count

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the id of a representative node.

    `edges` holds ids of the same type in `a` and `b`; nodes with only self-loops are omitted. Each
    iteration merges every node into its lowest-hash neighbour, which shrinks any graph, including
    long chains, by a constant factor on average. Iteration continues until no edges remain, and
    the partition count falls with the edge count, to a minimum of one per core.
    """
    remaining = materialize(_to_undirected_edges(edges))
    iterations: list[tuple[DataFrame, int]] = []
    while (n_edges := remaining.count()) or not iterations:
        n_partitions = estimate_task_count(edges.sparkSession, n_edges, _EDGES_PER_TASK)
        remaining = remaining.coalesce(n_partitions)
        representatives = materialize(
            _select_representatives(remaining, salt=len(iterations)).coalesce(
                n_partitions
            )
        )
        iterations.append((representatives, n_partitions))
        remaining = materialize(
            _to_undirected_edges(
                _contract_edges(remaining, representatives, n_partitions)
            ).coalesce(n_partitions)
        )

    labels = iterations.pop()[0].withColumnRenamed("leader", "component")
    for representatives, n_partitions in reversed(iterations):
        parent_labels = labels.withColumnRenamed("node", "leader")
        labelled = join_lookup(
            representatives, parent_labels, "leader", "left"
        ).coalesce(n_partitions)
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(labels)


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` by joining on `node`; an isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(salt), col), F.col(col).alias("id")) for col in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("leader"))
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, n_partitions: int
) -> DataFrame:
    for endpoint in "ab":
        edges = join_lookup(
            edges, representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = (
            edges.drop(endpoint)
            .withColumnRenamed("leader", endpoint)
            .coalesce(n_partitions)
        )
    return edges
