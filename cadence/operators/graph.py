"""Iterative graph algorithms on the artist collaboration graph.

The graph is an edge DataFrame; every round is a join of the edges with the
current per-node values followed by an aggregation per node, the pattern
Pregel-style systems use. Nothing is gathered on the driver except one
number per round to test for convergence. Each round's node values are
checkpointed to the shared folder, which cuts the lineage (so a lost
executor recomputes one round, not all of them) and keeps plans small.
A node with a huge degree makes one large join key, which adaptive
execution splits; the per-node aggregations combine partially in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpointed

#: Edges of one node that a task holds, at most; nodes with more are mirrored.
HUB_EDGES = 100_000


def undirected(pairs: DataFrame, a: str = "artist", b: str = "artist2", w: str = "num_collabs") -> DataFrame:
    """(src, dst, w) in both directions from unordered pair rows with a < b."""
    fwd = pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(w).cast("double").alias("w"))
    back = pairs.select(F.col(b).alias("src"), F.col(a).alias("dst"), F.col(w).cast("double").alias("w"))
    return fwd.unionByName(back)


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).distinct()


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges between numbers, names): ``names`` has each (node, number), numbers being in the order of the ids.

    Rounds that send values along all edges shuffle numbers in place of long
    ids. The edges are hash-partitioned by ``src`` and keep that partitioning.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = checkpointed(nodes_of(edges).orderBy("node").select("node", F.monotonically_increasing_id().alias("number")))
    ends = edges.join(names.toDF("src", "from"), "src").join(names.toDF("dst", "to"), "dst")
    return checkpointed(ends.select(F.col("from").alias("src"), F.col("to").alias("dst"), "w").repartition(parts, "src")), names


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Min-label propagation with an active set, as in Pregel: each round only
    the nodes whose label dropped in the previous round offer it to their
    neighbours, and a node keeps the smallest of its label and the offers.
    It stops when no label changes, after at most as many rounds as the
    longest shortest path, and raises an error at ``max_rounds``; late rounds touch only the shrinking frontier.
    """
    labels = checkpointed(nodes_of(edges).select("node", F.col("node").alias("label"), F.lit(True).alias("changed")))
    for _ in range(max_rounds):
        active = labels.where(F.col("changed")).select(F.col("node").alias("src"), "label")
        offered = edges.join(active, "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        nxt = labels.join(offered, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed"),
        )
        labels = checkpointed(nxt)
        if labels.where(F.col("changed")).limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"labels still change after {max_rounds} rounds")


def spread_edges(edges: DataFrame, totals: DataFrame, parts: int, hubs: bool) -> tuple[DataFrame, list[str]]:
    """(flow, columns to join it on): each node's edges with their share p of its weight, and an ``own`` row per node.

    ``totals`` has (src, total_w, mirrors). With ``hubs``, the edges of a node
    go to its mirrors by a hash of their other end, and the own row to the
    first. Edges and node values are hash-partitioned alike, and checkpoints
    keep that partitioning, so without hubs a round's join moves neither.
    """
    links = edges.join(totals, "src").select(
        "src", "dst", (F.col("w") / F.col("total_w")).alias("p"), F.lit(False).alias("own"), F.pmod(F.xxhash64("dst"), "mirrors").alias("mirror")
    )
    own = totals.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("own"), F.lit(0).cast("long").alias("mirror"))
    on = ["src", "mirror"] if hubs else ["src"]
    return checkpointed(links.unionByName(own).select("dst", "p", "own", *on).repartition(parts, *on)), on


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 300, check_every: int = 5
) -> DataFrame:
    """(node, pagerank) on a weighted undirected graph without isolated nodes.

    Solves rank = (1 - d) / N + d * P^T rank, with P the row-normalised
    weights. On an undirected graph P is similar to a symmetric matrix, so
    the spectrum of d * P^T is real and inside [-d, d]; Chebyshev
    semi-iteration (Golub and Varga) then converges by about
    d / (1 + sqrt(1 - d^2)) per round (0.56 for d = 0.85) instead of the
    power method's d, a third of the passes over the edges.

    Each round is one join of the edge list with the current iterate and one
    aggregation per node; a self-edge per node carries the node's current and
    previous values through the same aggregation, so a round reads the
    previous round once. Every ``check_every`` rounds the iterate is
    checkpointed and the run stops once no score moved by more than ``tol``
    of itself since the last check. The scores sum to 1.

    The edges of a hub are dealt to several mirrors of it, each of which gets
    the hub's current value, so no task holds all edges of one node.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges, names = numbered(edges)
    totals = checkpointed(edges.groupBy("src").agg(F.sum("w").alias("total_w"), F.ceil(F.count(F.lit(1)) / HUB_EDGES).alias("mirrors")))
    n, grand, most = totals.agg(F.count(F.lit(1)), F.sum("total_w"), F.max("mirrors")).first()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    flow, on = spread_edges(edges, totals, parts, most > 1)
    base = (1.0 - damping) / n
    start = F.lit(base) + F.lit(damping) * F.col("total_w") / F.lit(grand)
    state = checkpointed(totals.select(F.col("src").alias("node"), start.alias("x"), start.alias("x_prev"), "mirrors").repartition(parts, "node"))
    checked = state
    rho2 = damping * damping
    omega = 1.0
    for i in range(1, max_rounds + 1):
        omega = 1.0 if i == 1 else (1.0 / (1.0 - rho2 / 2.0) if i == 2 else 1.0 / (1.0 - rho2 * omega / 4.0))
        values = state.withColumnRenamed("node", "src")
        if len(on) > 1:
            values = values.withColumn("mirror", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mirrors") - 1)))
        step = (
            flow.join(values, on)
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.when(~F.col("own"), F.col("p") * F.col("x"))).alias("mv"),
                F.max(F.when(F.col("own"), F.col("x"))).alias("cur"),
                F.max(F.when(F.col("own"), F.col("x_prev"))).alias("prev"),
                F.max(F.when(F.col("own"), F.col("mirrors"))).alias("mirrors"),
            )
        )
        mv = F.coalesce(F.col("mv"), F.lit(0.0))
        state = step.select(
            "node",
            (F.lit(omega) * (F.lit(base) + F.lit(damping) * mv - F.col("prev")) + F.col("prev")).alias("x"),
            F.col("cur").alias("x_prev"),
            "mirrors",
        )
        if i % check_every and i < max_rounds:
            continue
        state = checkpointed(state.repartition(parts, "node"))
        last = checked.select("node", F.col("x").alias("x_last"))
        delta = state.join(last, "node").agg(
            F.max(F.abs(F.col("x") - F.col("x_last")) / F.abs(F.col("x")))
        ).first()[0] or 0.0
        checked = state
        if delta < tol:
            return state.select(F.col("node").alias("number"), F.col("x").alias("rank")).join(names, "number").select("node", "rank")
    raise RuntimeError(f"ranks still move by more than {tol} after {max_rounds} rounds")


def hops_from(edges: DataFrame, seed: str, max_rounds: int = 1000) -> DataFrame:
    """(node, hops): breadth-first distance from ``seed`` to every reachable node."""
    links = edges.select("src", "dst")
    seen = links.where(F.col("src") == F.lit(seed)).select(F.col("src").alias("node")).distinct()
    seen = checkpointed(seen.select("node", F.lit(0).alias("hops")))
    frontier = seen
    for level in range(1, max_rounds + 1):
        reached = (
            frontier.select(F.col("node").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen.select("node"), "node", "left_anti")
        )
        frontier = checkpointed(reached.select("node", F.lit(level).alias("hops")))
        if frontier.limit(1).count() == 0:
            return seen
        seen = checkpointed(seen.unionByName(frontier))
    raise RuntimeError(f"nodes are still being reached after {max_rounds} rounds")


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """(node, community) by weighted label propagation.

    Every node starts with its own id; each round it adopts the label with
    the largest total edge weight among its neighbours and itself (its own
    label weighing as its strongest edge), ties going to the smallest label.
    A fixed number of synchronous rounds keeps the cost predictable.
    """
    edges, names = numbered(edges)
    labels = names.select(F.col("number").alias("node"), F.col("number").alias("label"))
    strongest = edges.groupBy(F.col("src").alias("node")).agg(F.max("w").alias("self_w"))
    strongest = checkpointed(strongest)
    for _ in range(rounds):
        votes = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), "label", "w")
            .unionByName(labels.join(strongest, "node").select("node", "label", F.col("self_w").alias("w")))
            .groupBy("node", "label")
            .agg(F.sum("w").alias("score"))
        )
        best = votes.groupBy("node").agg(
            F.min_by("label", F.struct(-F.col("score"), F.col("label"))).alias("label")
        )
        labels = checkpointed(best)
    named = labels.toDF("number", "label").join(names, "number").select("node", "label")
    return named.join(names.toDF("community", "label"), "label").select("node", "community")
