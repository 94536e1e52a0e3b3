"""Connected components and PageRank over edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.operators.joins import join_null_safe
from tapweave.workspace import materialize

ITERATIONS_PER_CHECKPOINT = 5


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `edges` is undirected, with the columns `node` and `neighbour`. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A chain of n nodes takes about log n iterations, and the edge table never grows.
    """
    oriented_edges = edges.where(F.col("node") != F.col("neighbour")).select(
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    )
    edges = materialize(oriented_edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.withColumnRenamed("neighbour", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("low")
    )
    joined = join_null_safe(edges, min_neighbours, ["neighbour"], "left")
    return joined.select("node", F.coalesce("low", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("low"))
    min_edge_node = F.when(F.col("neighbour") == F.col("low"), F.col("node"))
    return (
        join_null_safe(edges, min_neighbours, ["node"])
        .select(
            F.coalesce(min_edge_node, "neighbour").alias("node"),
            F.col("low").alias("neighbour"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score` after exactly `iterations` steps from 1/N.

    `edges` has one row per non-null `source` and `target`, with a positive `weight`. It is read
    several times, so it should be materialized. Teleport mass and the scores of dangling nodes
    are distributed uniformly over all nodes.
    """
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")), "page-rank"
    )
    uniform_share = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_matrix(edges, nodes, damping, uniform_share), "page-rank"
    )
    initial_scores = nodes.select(
        "node", F.lit(uniform_share).alias("score"), "outflow"
    )
    teleport_mass = initial_scores.agg(
        F.sum(F.col("score") * _teleport_fraction(damping)).alias("score")
    )
    scores = initial_scores.drop("outflow").unionByName(
        teleport_mass, allowMissingColumns=True
    )
    for iteration in range(1, iterations + 1):
        contributions = join_null_safe(
            scores.withColumnRenamed("node", "source"), transitions, ["source"]
        )
        scores = contributions.groupBy("node").agg(
            F.sum(F.col("score") * F.col("share")).alias("score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "page-rank")
    return scores.where(F.col("node").isNotNull())


def _teleport_fraction(damping: float) -> Column:
    """Return the fraction of a node's score that the next iteration distributes uniformly."""
    return F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_share: float
) -> DataFrame:
    """Compute the `share` of each `source`'s score passed to each `node` in one iteration.

    A virtual node with a null ID holds the teleport mass. Every contribution to a node also adds
    its teleport fraction to the virtual node, which avoids a global sum in each iteration.
    """
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    from_teleport = nodes.select("node", F.lit(uniform_share).alias("share"))
    to_nodes = edge_transitions.unionByName(from_teleport, allowMissingColumns=True)
    to_teleport = (
        to_nodes.join(nodes, "node")
        .groupBy("source")
        .agg(F.sum(F.col("share") * _teleport_fraction(damping)).alias("share"))
    )
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True)
