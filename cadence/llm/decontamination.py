"""Benchmark decontamination: documents that hold benchmark texts, edits allowed.

Texts are compared as lower-case words with single spaces. Each benchmark item
is cut into overlapping passages of two lengths. If a passage of m characters occurs with at
most k edits, at least m - q + 1 - k * q of its q-grams survive, all within k
diagonals of each other (the q-gram lemma). So shared q-grams are counted in
overlapping bands of diagonals, bands with enough of them are kept, and a
banded alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cadence.llm.common import mix, powers

Q = 10
#: Characters of a long and a short passage; each starts half its length after the last one of its kind.
#: Long ones bear more edits in one place. Every excerpt of EXCERPT characters holds a whole short one.
PASSAGE, SHORT = 100, 60
#: Characters from which an exact excerpt of an item is found, wherever it starts.
EXCERPT = SHORT + SHORT // 2 - 1
#: Edits per character of a passage.
ERROR_RATE = 0.08
#: Characters of benchmark items that are compared in one pass over the documents.
ITEM_BLOCK = 2_000_000

_PLAIN = np.full(0x110000, 32, dtype="<u4")
_FILTER_BITS = 22


def plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(code points, end of each text) of texts as lower-case words with single spaces.

    A zero ends each text, so no q-gram spans two of them.
    """
    if _PLAIN[97] == 32:
        for c in range(0x110000):
            if chr(c).isalnum():
                low = chr(c).lower()
                _PLAIN[c] = ord(low) if len(low) == 1 else c
        _PLAIN[0] = 0
    joined = "\0".join([t.replace("\0", " ") for t in texts]) + "\0"
    c = _PLAIN[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")]
    keep = np.ones(len(c), dtype=bool)
    keep[1:] = (c[1:] != 32) | ((c[:-1] != 32) & (c[:-1] != 0))
    keep[:1] = c[:1] != 32
    c = c[keep]
    return c, np.flatnonzero(c == 0)


def gram_hashes(c: np.ndarray) -> np.ndarray:
    """Hash of the q-gram at each position."""
    if len(c) < Q:
        return np.zeros(0, dtype=np.uint64)
    step = powers(0x9E3779B97F4A7C15, 9)
    h, size = c.astype(np.uint64), 1
    while 2 * size <= Q:
        h = h[:-size] * step[size] + h[size:]
        size *= 2
    out, done = h, size
    while done < Q:
        more = min(size, Q - done)
        part = c.astype(np.uint64) if more == 1 else None
        if part is None:
            part, n = c.astype(np.uint64), 1
            while 2 * n <= more:
                part = part[:-n] * step[n] + part[n:]
                n *= 2
            more = n
        tail = part[done : done + len(c) - done - more + 1]
        out = out[: len(tail)] * step[more] + tail
        done += more
    return mix(out)


def aligned(passage: np.ndarray, region: np.ndarray, edits: int) -> int:
    """Fewest edits that turn some part of ``region`` into ``passage``, or -1 if over ``edits``.

    Per number of edits, each diagonal of the band keeps how much of the
    passage it has matched.
    """
    p, r = passage.tolist(), region.tolist()
    m, n = len(p), len(r)
    # A passage may start anywhere in the region. One that starts d characters before it lacks
    # these: its diagonal -d opens once d edits are used.
    closed = -m - edits - 2
    reach = {d: 0 if d >= 0 else closed for d in range(-edits, n + 1)}
    for used in range(edits + 1):
        new = {}
        for d in reach:
            at = reach[d] if not used else max(reach[d] + 1, reach.get(d - 1, closed), reach.get(d + 1, closed) + 1)
            if at < 0:
                new[d] = closed
                continue
            at = min(at, m, n - d)
            while at < m and at + d < n and p[at] == r[at + d]:
                at += 1
            if at >= m:
                return used
            new[d] = at
        reach = new
    return -1


class Passages:
    """The q-grams of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.item, self.text, self.edits, self.least = [], [], [], []
        for item, text in items:
            c, _ = plain([text])
            c = c[: len(c) - 1 - (len(c) > 1 and c[-2] == 32)]
            # An item that is no longer than a short passage is one passage, not one of each kind.
            places = [(at, size) for size in (PASSAGE, SHORT)[: 1 + (len(c) > SHORT)] for at in range(0, max(1, len(c) - size // 2), size // 2)]
            for at, size in places:
                part = c[at : at + size] if at + size <= len(c) else c[max(0, len(c) - size) :]
                if len(part) < Q:
                    continue
                k = min(int(len(part) * ERROR_RATE), (len(part) - Q) // Q)
                self.item.append(item)
                self.text.append(part)
                self.edits.append(k)
                self.least.append(len(part) - Q + 1 - k * Q)
        hashes = [gram_hashes(t) for t in self.text]
        all_hashes = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.passage = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.offset = np.concatenate([np.arange(len(h)) for h in hashes])[order] if hashes else np.zeros(0, dtype=np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.edits, self.least = np.array(self.edits, dtype=np.int64), np.array(self.least, dtype=np.int64)

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """(text number, item, edits) for each passage found in each text."""
        c, ends = plain(texts)
        h = gram_hashes(c)
        at = np.flatnonzero(self.maybe[h >> np.uint64(64 - _FILTER_BITS)]) if len(h) else np.zeros(0, dtype=np.int64)
        low = np.searchsorted(self.hashes, h[at])
        count = np.searchsorted(self.hashes, h[at], side="right") - low
        place = np.repeat(at, count)
        posting = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        passage = self.passage[posting]
        diagonal = place - self.offset[posting] + PASSAGE
        width = self.edits[passage] + 1
        band = diagonal // width
        # A band and its neighbour make one of twice the width; a text's q-gram counts once in it.
        keys = np.concatenate([passage * (len(c) + 2 * PASSAGE) + band, passage * (len(c) + 2 * PASSAGE) + band + 1])
        found, counts = np.unique(keys, return_counts=True)
        if not len(found):
            return
        passage, band = np.divmod(found, len(c) + 2 * PASSAGE)
        enough = counts >= self.least[passage]
        done: set[tuple[int, int]] = set()
        for p, b in zip(passage[enough].tolist(), band[enough].tolist()):
            k = int(self.edits[p])
            start = (b - 1) * (k + 1) - PASSAGE - k
            # The middle of the passage lies in its text, however short it is; the region ends with that text.
            text = int(np.searchsorted(ends, max(0, min(start + k + len(self.text[p]) // 2, len(c) - 1))))
            region = c[max(0, start, int(ends[text - 1]) + 1 if text else 0) : min(start + len(self.text[p]) + 4 * k + 3, int(ends[text]))]
            if (text, p) not in done and (edits := aligned(self.text[p], region, k)) >= 0:
                done.add((text, p))
                yield text, self.item[p], edits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, passages, edits): the benchmark items that each document holds.

    An exact excerpt of ``EXCERPT`` characters is enough, from any place of the
    item. ``passages`` counts the item's passages found, long and short, and
    ``edits`` is the fewest edits of one. Documents without a leak, null and empty texts, and items of fewer
    than ``Q`` characters give no row; repeated documents and items count as
    one; other columns are ignored. Items are compared with all documents in
    blocks of bounded size, one pass per block.
    """
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // ITEM_BLOCK) + 1
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = None
    for block in range(blocks):
        some = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator()]
        shared = docs.sparkSession.sparkContext.broadcast(some)

        def run(batches, shared=shared):
            passages = Passages(shared.value)
            for b in batches:
                at, items, edits, first, size = [], [], [], 0, 0
                texts = b.column(1).to_pylist()
                for i, t in enumerate(texts):
                    size += len(t)
                    if size >= 1 << 19 or i == len(texts) - 1:
                        for n, item, k in passages.find(texts[first : i + 1]):
                            at.append(first + n)
                            items.append(item)
                            edits.append(k)
                        first, size = i + 1, 0
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(at, pa.int64())), pa.array(items, item_type), pa.array(edits, pa.int32())], names=["doc_id", "item_id", "edits"])

        one = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int")
        found = one if found is None else found.union(one)
    return found.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("passages"), F.min("edits").alias("edits"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they hold."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
