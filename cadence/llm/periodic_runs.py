"""Passages that repeat themselves: runs of words with a short period, such as looped phrases.

A run of period q is a stretch of words in which words q apart are equal. It
counts if it holds its period ``REPEATS`` times. Inside a run, everything comes
back at distance q, the smallest hash of a window too. So for each scale k
(16, 32, 64, ... words), groups of k words that are the minimum of a window of
k / 2 are paired with the next equal group. Two equal groups between k / 2 and
k apart are a seed, and comparing words in both directions gives the run. Runs
of at most ``SHORT`` words a period are found by comparing the text with
itself, shifted by each such period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import mix

#: How often a run must hold its period, and the fewest words it must have.
REPEATS = 4
LEAST_WORDS = 6
#: The longest period that is looked for by shifting the text.
SHORT = 8
#: Texts are compared in blocks of about so many bytes; a longer text is a block of its own.
BLOCK = 1 << 20

_RUNS = "array<struct<start:int,length:int,period:int>>"


def word_ids(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words, their numbers, words per text) of UTF-8 texts; equal words, and no others, share a number."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    said, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    some = pc.not_equal(pc.binary_length(said), 0)
    words, owner = said.filter(some), owner.filter(some).to_numpy()
    return words, words.dictionary_encode().indices.to_numpy().astype(np.int64), np.bincount(owner, minlength=len(texts))


def _least_length(period: int) -> int:
    return max(LEAST_WORDS, REPEATS * period)


def _shifted(ids: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of each stretch that equals itself when shifted by ``period``."""
    same = np.zeros(max(len(ids) - period, 0) + 2, dtype=np.int8)
    same[1:-1] = ids[period:] == ids[: len(same) - 2]
    edge = np.diff(same)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
    long = ends - starts >= _least_length(period)
    return [(a, b, period) for a, b in zip(starts[long].tolist(), ends[long].tolist())]


def _window_minima(h: np.ndarray, window: int) -> np.ndarray:
    """The places that hold the smallest value of some window, the first of equal ones."""
    bits = np.uint64(max(len(h) - 1, 1).bit_length())
    place = np.arange(len(h), dtype=np.uint64)
    low, size = (h >> bits << bits) | place, 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at[np.append(True, at[1:] != at[:-1])]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first entries of two arrays agree; looks no further than twice the answer."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differ = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = min(done + step, n), step * 2
    return n


def _seeded(ids: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the stretches of periods over ``SHORT``, in order of the period's scale.

    A group of k words can't come back inside a run before its period q if
    q <= k, and a run of four periods holds k / 2 <= q windows of such groups
    and their next occurrences. So each run has a seed at its scale.
    """
    found: list[tuple[int, int, int]] = []
    h, k = mix(ids.astype(np.uint64) + np.uint64(1)), 1
    while k <= SHORT or REPEATS * (k // 2 + 1) <= longest:
        if k > SHORT:
            at = _window_minima(h, k // 2)
            at = at[np.argsort(h[at], kind="stable")]
            gap = at[1:] - at[:-1]
            seed = np.flatnonzero((h[at[1:]] == h[at[:-1]]) & (gap > k // 2) & (gap <= k))
            seed = seed[np.lexsort((at[seed], gap[seed]))]
            period, end = 0, 0
            for i, q in zip(at[seed].tolist(), gap[seed].tolist()):
                if q == period and i + q < end:
                    continue
                after = _agreeing(ids[i:], ids[i + q :])
                before = _agreeing(ids[:i][::-1], ids[: i + q][::-1])
                period, end = q, i + q + after
                if end - i + before >= _least_length(q):
                    found.append((i - before, end, q))
        if len(h) <= 2 * k:
            break
        h = mix(h[:-k] * np.uint64(0x9E3779B97F4A7C15) + h[k:])
        k *= 2
    return found


def runs_of(ids: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run in texts that lie end to end, by text, start and period."""
    # A number of its own after each text keeps runs from crossing it.
    ends = np.cumsum(sizes)
    ids = np.insert(ids, ends, -1 - np.arange(len(sizes)))
    begins = ends - sizes + np.arange(len(sizes))
    found = [r for q in range(1, SHORT + 1) for r in _shifted(ids, q)] + _seeded(ids, int(sizes.max(initial=0)))
    # A stretch also repeats at multiples of its period; the smallest one comes first.
    smallest: dict[tuple[int, int], int] = {}
    for start, end, q in found:
        smallest[start, end] = min(q, smallest.get((start, end), q))
    text = np.searchsorted(begins, [start for start, _ in smallest], side="right") - 1
    return sorted((t, start - int(begins[t]), end - start, q) for t, ((start, end), q) in zip(text.tolist(), smallest.items()))


def _blocks(texts: pa.Array):
    """Slices of about ``BLOCK`` bytes."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        size += n
        if size >= BLOCK:
            yield start, texts.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts.slice(start)


def _find(batches):
    for b in batches:
        for first, texts in _blocks(b.column(1)):
            words, ids, sizes = word_ids(texts)
            begins = np.cumsum(sizes) - sizes
            runs: list[list[dict]] = [[] for _ in range(len(texts))]
            edge = np.zeros(len(ids) + 1, dtype=np.int32)
            for text, start, length, q in runs_of(ids, sizes):
                runs[text].append({"start": start, "length": length, "period": q})
                edge[begins[text] + start + q] += 1
                edge[begins[text] + start + length] -= 1
            kept = np.cumsum(edge[:-1]) == 0
            owner = np.repeat(np.arange(len(texts)), sizes)[kept]
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
            rest = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).slice(first, len(texts)),
                    pa.array(sizes, pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))),
                    pc.binary_join(rest, " "),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row, from its whole text.

    Words are split at ASCII white space and numbered from 0. ``runs`` lists
    (start, length, period) of the stretches with smallest period ``period``
    that no neighbouring word extends, by start, then period; ``collapsed``
    has the words that are in no run, or only in the first period of runs,
    joined by single spaces. Null texts have no words. Repeated rows give
    repeated results, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_find, f"doc_id {kind}, n_words long, runs {_RUNS}, collapsed string")


def _longest_lasting(runs: Column) -> Column:
    """The run that holds its period most often; the first of equals, null if there is none."""
    def repeats(r, of):
        return r["length"].cast("long") * of["period"]

    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(repeats(r, best) > repeats(best, r), r).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row its number of runs, the one that repeats most, and digests of all runs and of the collapsed text."""
    found = find_runs(docs).withColumn("top", _longest_lasting(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"top.{c}").cast("long").alias(c) for c in ("start", "length", "period")),
        F.expr("1000L * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
