"""Helpers shared by the text operators: word hashes, local link forests, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpointed

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.array([32, 9, 10, 11, 12, 13], dtype=np.uint8)
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), SPACES)
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; a worker keeps those that a usual block of texts needs."""
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        held[0] = 1
        held = np.multiply.accumulate(held)
        if n <= 1 << 22:
            _POWERS[base] = held
    return held[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every run of bytes other than white space.

    A word's hash is a polynomial over its bytes, taken from running sums over
    the whole buffer, so the cost is a few vector operations per byte.
    """
    n = len(data)
    inside = np.zeros(n + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, n), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts])


def text_blocks(ids, texts, limit: int = 1 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """(ids, UTF-8 texts) in blocks of about ``limit`` bytes; null texts are empty."""
    some_ids, some, size = [], [], 0
    for i, t in zip(ids, texts):
        b = b"" if t is None else t.encode("utf-8", "replace")
        some_ids.append(i)
        some.append(b)
        size += len(b) + 1
        if size >= limit:
            yield some_ids, some
            some_ids, some, size = [], [], 0
    if some_ids:
        yield some_ids, some


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) for every linked node but the roots.

    root is the smallest node that the links (a[i], b[i]) connect it with: as
    many rows as nodes at most, however many links there are.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        while not np.array_equal(new, hop := new[new]):
            new = hop
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def cells(hashed: Column, blocks: Column) -> Column:
    """Where a row of a large group goes, so that every two rows of the group meet once.

    The group is cut into ``blocks`` by a hash; a cell compares two blocks or
    one with itself. ``side`` is the row's block, or -1 in its block's own
    cell; rows of equal side, other than -1, need no comparison there.
    """
    own = F.pmod(hashed, blocks).cast("int")
    return F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda j: F.struct(
            (F.least(own, j).cast("long") * blocks + F.greatest(own, j)).alias("cell"),
            F.when(j == own, F.lit(-1)).otherwise(own).alias("side"),
        ),
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of the links (a, b): the smallest node reachable, for every linked node.

    Every round points each node at its smallest neighbour, follows these
    pointers to their ends (each step doubles how far they reach), and
    replaces both ends of every link by what they point at; links inside one group vanish, so the rest shrinks by a
    constant factor. Rounds go on until no link is left. What a round stores
    is checkpointed, so a lost executor repeats one round.
    """
    links = checkpointed(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
        up = checkpointed(both.groupBy("node").agg(F.least("node", F.min("to")).alias("up")))
        moved = True
        while moved:
            over = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            up = checkpointed(up.join(over, "up", "left").select("node", F.coalesce("top", "up").alias("up"), (F.col("top") < F.col("up")).alias("moved")))
            moved = not up.where("moved").isEmpty()
            up = up.drop("moved")
        steps.append(up)
        for end in ("a", "b"):
            links = links.join(up.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("up", end)
        links = checkpointed(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("up", "component")
    for up in steps[1:]:
        found = found.join(up.select(F.col("node").alias("component"), "up"), "component", "left").select("node", F.coalesce("up", "component").alias("component"))
    return found


def arrow(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
