"""Graph algorithms implemented as iterative joins and aggregations over a `source`/`target` edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.totals import sum_of
from ticketlake.operators.joins import null_safe_join
from ticketlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_SCORE = 32
_STEPS_PER_CHECKPOINT = 10


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another node with its `component`, the smallest node reachable from it.

    Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Edges are rewired until every component is a star, roughly halving path lengths per iteration.
    The edge count never grows, and no step collects a node's adjacency list.
    """
    edges = materialize(
        input_edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .distinct()
    )
    while True:
        rewired_edges = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(rewired_edges)
        if edges.filter("moved").isEmpty():
            break
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    ).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    should_rewire = F.col("low") != F.col("least")
    return null_safe_join(edges, min_neighbours, ["high"]).select(
        F.when(should_rewire, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | should_rewire).alias("moved"),
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores, returning `node`, `weight_in`, `weight_out` and `score`.

    `edges` must have a positive `weight` and no null nodes. Scores sum to 1. The score of a dangling node (one with
    no outgoing edges) is distributed evenly across all nodes.
    """
    edges = materialize(edges)
    endpoints = F.array(
        F.struct(
            F.col("target").alias("node"),
            F.col("weight").alias("inward"),
            F.lit(0).alias("outward"),
        ),
        F.struct(
            F.col("source").alias("node"),
            F.lit(0).alias("inward"),
            F.col("weight").alias("outward"),
        ),
    )
    nodes = materialize(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("inward").alias("weight_in"), F.sum("outward").alias("weight_out"))
    )
    score_bytes = F.octet_length(F.col("node").cast("string")) + _BYTES_PER_SCORE
    node_count, total_score_bytes = nodes.agg(F.count("*"), sum_of(score_bytes)).first()
    matrix = materialize(_build_transition_matrix(edges, nodes, node_count, damping))
    scores = matrix.filter(F.col("node").isNull()).select(
        F.col("target").alias("node"), F.col("share").alias("score")
    )
    # Both strategies shuffle the transition matrix once and reuse it. Broadcasting the scores avoids further shuffles.
    if total_score_bytes <= MAX_BROADCAST_BYTES:
        matrix = matrix.repartition("target")
        join_hint = "broadcast"
    else:
        join_hint = "shuffle_hash"
    for iteration in range(1, iterations + 1):
        contributions = null_safe_join(matrix, scores.hint(join_hint), ["node"])
        scores = (
            contributions.groupBy("target")
            .agg(F.sum(F.col("share") * F.col("score")))
            .toDF("node", "score")
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node")


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the fraction (`share`) of its score that each `node` contributes to each `target` per iteration.

    Uniformly distributed score is routed through a virtual teleport node, represented by null. Every contribution to
    a node also credits the teleport node with the fraction that the recipient will redistribute. This precomputes the
    teleport mass for the next iteration, so each iteration is one join and one sum, with no global aggregation.
    """
    edge_transitions = null_safe_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    targets = nodes.select(
        F.col("node").alias("target"),
        F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0).alias("given_up"),
    )
    from_teleport = targets.select(
        "target", F.lit(1 / max(node_count, 1)).alias("share")
    )
    to_nodes = edge_transitions.unionByName(from_teleport, allowMissingColumns=True)
    to_teleport = (
        null_safe_join(to_nodes, targets, ["target"])
        .groupBy("node")
        .agg(F.sum(F.col("share") * F.col("given_up")).alias("share"))
    )
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True)
