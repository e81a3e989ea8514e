"""Near-duplicate embeddings through hierarchical navigable small-world graphs.

Vectors of one label are dealt out in shards of bounded size. Each shard is
indexed by a layered graph in which a search walks greedily towards the query
and keeps a beam of the nearest vectors; every shard answers for every vector
of the label. A sample of each shard's answers is compared with a full scan,
and the beam is doubled until the recall is met. Cosines of what was found are
then computed in double precision, and links are united to components.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import cells, components, local_stars
from cadence.session import checkpointed

THRESHOLD = 0.98
#: Vectors in one shard, about.
SHARD = 6_000
#: Neighbours per vector, first beam width, and the recall that an audit of so many queries must find.
NEIGHBOURS, BEAM, RECALL, AUDITED = 10, 24, 0.99, 128


class SmallWorld:
    """The layered graph over the rows of ``unit``, vectors of length one."""

    def __init__(self, unit: np.ndarray, neighbours: int = NEIGHBOURS, beam: int = 32) -> None:
        self.unit, self.most = unit, neighbours
        levels = np.floor(-np.log(np.random.default_rng(7).random(len(unit))) / np.log(neighbours)).astype(int)
        self.layers: list[dict[int, list[int]]] = []
        self.top = 0
        for i, level in enumerate(levels.tolist()):
            self._add(i, level, beam)

    def _add(self, i: int, level: int, beam: int) -> None:
        query, start = self.unit[i], [self.top]
        for depth in range(len(self.layers) - 1, -1, -1):
            found = self._walk(query, start, depth, 1 if depth > level else beam)
            start = [n for _, n in found]
            if depth <= level:
                self._link(i, found, depth)
        if level >= len(self.layers):
            self.layers += [{i: []} for _ in range(level + 1 - len(self.layers))]
            self.top = i

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """The nearest vectors that aren't nearer to one already chosen; the rest fills up."""
        near = near[: 3 * most]
        ids = [n for _, n in near]
        among = self.unit[ids] @ self.unit[ids].T
        kept: list[int] = []
        for at, (likeness, _) in enumerate(near):
            if len(kept) < most and (not kept or among[at, kept].max() < likeness):
                kept.append(at)
        chosen = set(kept)
        kept += [at for at in range(len(ids)) if at not in chosen][: most - len(kept)]
        return [ids[at] for at in kept]

    def _link(self, i: int, found: list[tuple[float, int]], depth: int) -> None:
        layer, most = self.layers[depth], self.most * (2 if depth == 0 else 1)
        layer[i] = self._spread(found, self.most)
        for n in layer[i]:
            links = layer[n]
            links.append(i)
            if len(links) > most:
                likeness = self.unit[links] @ self.unit[n]
                order = np.argsort(-likeness, kind="stable").tolist()
                layer[n] = self._spread([(float(likeness[o]), links[o]) for o in order], most)

    def _walk(self, query: np.ndarray, start: list[int], depth: int, beam: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest vectors met in one layer, nearest first."""
        layer, unit = self.layers[depth], self.unit
        seen = set(start)
        best = [(float(s), n) for s, n in zip(unit[start] @ query, start)]
        todo = [(-s, n) for s, n in best]
        heapq.heapify(best)
        heapq.heapify(todo)
        while len(best) > beam:
            heapq.heappop(best)
        while todo:
            far, n = heapq.heappop(todo)
            if len(best) >= beam and -far < best[0][0]:
                break
            new = [x for x in layer[n] if x not in seen]
            if not new:
                continue
            seen.update(new)
            for s, x in zip((unit[new] @ query).tolist(), new):
                if len(best) < beam:
                    heapq.heappush(best, (s, x))
                    heapq.heappush(todo, (-s, x))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, x))
                    heapq.heappush(todo, (-s, x))
        return sorted(best, reverse=True)

    def nearest(self, query: np.ndarray, beam: int) -> list[tuple[float, int]]:
        start = [self.top]
        for depth in range(len(self.layers) - 1, 0, -1):
            start = [n for _, n in self._walk(query, start, depth, 1)]
        return self._walk(query, start, 0, beam)


def linked(index: np.ndarray, queries: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """(query, indexed vector) of the pairs found whose cosine reaches ``threshold``."""
    unit = index / np.linalg.norm(index, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    graph = SmallWorld(unit)
    audited = np.unique(np.linspace(0, len(asked) - 1, AUDITED).astype(int))
    truth = (asked[audited] @ unit.T >= threshold).sum(axis=1)
    found: dict[int, list[int]] = {}

    def ask(some: list[int], beam: int) -> None:
        while some:
            full = []
            for q in some:
                near = graph.nearest(asked[q], beam)
                # Vectors just below the threshold stay until the exact check.
                found[q] = [n for s, n in near if s >= threshold - 1e-9]
                if len(found[q]) == len(near) < len(unit):
                    full.append(q)
            some, beam = full, 4 * beam

    beam = BEAM
    while True:
        ask(audited.tolist(), beam)
        if sum(len(found[q]) for q in audited.tolist()) >= RECALL * truth.sum() or beam >= len(unit):
            break
        beam *= 2
    ask([q for q in range(len(asked)) if q not in found], beam)
    a = np.repeat(np.arange(len(asked)), [len(found[q]) for q in range(len(asked))])
    b = np.array([n for q in range(len(asked)) for n in found[q]], dtype=np.int64)
    exact = np.einsum("ij,ij->i", queries[a], index[b]) / (np.linalg.norm(queries[a], axis=1) * np.linalg.norm(index[b], axis=1)) if len(a) else np.zeros(0)
    return a[exact >= threshold], b[exact >= threshold]


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Links among a shard, or between two: per vector their number and the smallest vector they connect it with."""
    vectors = np.stack(frame.vector.to_numpy()).astype(np.float64)
    ids, copies, side = frame.id.to_numpy(), frame.copies.to_numpy(), frame.side.to_numpy()
    first = np.flatnonzero(side == side.min())
    other = np.flatnonzero(side != side.min()) if side.min() >= 0 else first
    if not len(other):
        return pd.DataFrame({"id": [], "root": [], "n_links": []})
    q, n = linked(vectors[first], vectors[other])
    a, b = other[q], first[n]
    if side.min() < 0:  # a link found from one end counts for both
        low, high = np.minimum(a, b), np.maximum(a, b)
        pairs = np.unique(np.stack([low, high], axis=1)[low != high], axis=0)
        a, b = pairs[:, 0], pairs[:, 1]
    counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    node, root = local_stars(ids[a], ids[b])
    to = pd.Series(root, index=node)
    some = counts > 0
    return pd.DataFrame({"id": ids[some], "root": to.reindex(ids[some]).fillna(pd.Series(ids[some], index=ids[some])).astype("int64").to_numpy(), "n_links": counts[some].astype("int64")})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and not null and their cosine is
    ``THRESHOLD`` at least. Vectors that are null, zero or empty, or hold null
    or non-finite values, link with nothing; vectors of different lengths
    aren't compared. Equal vectors are compared once.
    ``component_id`` is the smallest vec_id reachable. Other columns are ignored.
    """
    e = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", e.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = checkpointed(rows.where(sound).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sizes = classes.groupBy("label", F.size("vector").alias("length")).count()
    blocks = F.ceil(F.col("count") / F.lit(SHARD)).cast("int")
    sized = classes.withColumn("length", F.size("vector")).join(sizes, ["label", "length"])
    dealt = sized.select("label", "length", "id", "copies", "vector", F.explode(cells(F.xxhash64("id"), blocks)).alias("c"))
    # A stated number of partitions keeps cells apart: their work is large, their bytes are few.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = dealt.select("label", "length", "c.cell", "c.side", "id", "copies", "vector").repartition(parts, "label", "length", "cell")
    links = checkpointed(found.groupBy("label", "length", "cell").applyInPandas(_compare, "id long, root long, n_links long"))
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("n_links").alias("n"))
    known = classes.join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of a component is kept."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
