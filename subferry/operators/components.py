"""Connected components by randomized contraction.

Each iteration merges every node into the lowest-ranked of itself and its neighbors, ranked by a hash
that is reseeded per iteration. The graph shrinks by a constant fraction each time regardless of topology,
so a chain of n nodes takes about log n iterations, and converged components incur no further cost.
Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subferry.operators.joins import SaltedJoin
from subferry.sources.scratch import materialize


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the leader it merges into, which may be itself."""
    node_rank, neighbor_rank = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "other")
    )
    candidate = F.when(node_rank <= neighbor_rank, F.col("node")).otherwise(
        F.col("other")
    )
    return edges.groupBy("node").agg(
        F.min_by(candidate, F.least(node_rank, neighbor_rank)).alias("leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, node_join: SaltedJoin
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    with_leader = node_join.join(edges, leaders, "other", "inner")
    swapped = with_leader.select("other", "node", "leader").toDF(
        "node", "other", "other_leader"
    )
    contracted = (
        node_join.join(swapped, leaders, "other", "inner")
        .select("leader", "other_leader")
        .toDF("node", "other")
    )
    return contracted.filter(F.col("node") != F.col("other")).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, identified by one of its members.

    Each iteration is materialized to the shared folder, so executor loss recomputes at most one iteration.
    """
    edges = edge_list.toDF("node", "other")
    bidirectional = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    edges = materialize(edges.select(F.inline(bidirectional)).distinct())
    iterations = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(iterations)))
        node_join = SaltedJoin(edges, ["node"])
        iterations.append((leaders, node_join))
        edges = materialize(_contract_edges(edges, leaders, node_join))

    # A leader's degree bounds its follower count, so each iteration's hot keys can be reused for salting.
    components = edges.toDF("node", "component")
    for leaders, node_join in reversed(iterations):
        joined = node_join.join(
            leaders.toDF("follower", "node"), components, "follower"
        )
        components = joined.select("follower", F.coalesce("component", "node")).toDF(
            "node", "component"
        )
    return components
