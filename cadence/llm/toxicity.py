"""Toxicity scores from a learned lexicon, misspellings included, weighted by context.

Terms that mark toxic documents are learned from labels: whole words, and
stems that many different words share. A trie holds them. Each word of a text
runs through the trie and a Levenshtein automaton at once: a state is the set
of trie nodes reachable with few enough edits, and states are built when first
needed, so a word costs one table lookup per letter and most words end early.
A hit counts less inside quotation marks or near words that report speech,
and more beside a word that addresses the reader.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import checkpointed

#: Labelled documents that the lexicon and the scale of the score are learned from, at most.
TRAINING_DOCS = 12_000
#: Candidate terms that reach the driver, at most, the most telling first.
CANDIDATES = 4_000
STEM_LETTERS = range(4, 9)
#: Least weight (log odds) and evidence (twice the log likelihood ratio) of a term.
LEAST_WEIGHT, LEAST_EVIDENCE = 2.0, 22.0
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

#: Factors for a hit's surroundings, and how many words around it are looked at.
QUOTED, REPORTED, ADDRESSED, WINDOW = 0.4, 0.6, 1.5, 5
REPORTING = frozenset("said says called calls wrote quote quoted word term sagte nannte schrieb dit disait mot dijo llamó palabra".split())
ADDRESSING = frozenset("you your u du dich dir ihr tu toi vous te ti usted".split())

_WORD = re.compile(r"[^\W_]+")


def edits_allowed(word: str) -> int:
    """Typing errors within which a word is still recognised."""
    return 0 if len(word) < 5 else 1 if len(word) < 9 else 2


class FuzzyTrie:
    """Finds the term that a word spells, within the edits that the term allows.

    Stems match the start of a word exactly. A misspelling of a word that a
    stem covers counts as the stem.
    """

    def __init__(self, words: dict[str, float], stems: dict[str, float]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.term: list[tuple[str, float] | None] = [None]
        self.room = [0]  # most edits that a term below the node allows
        self.allowed = [0]  # edits that the node's own term allows
        self.swaps: dict[str, tuple[str, float, int]] = {}  # terms with two neighbouring letters swapped
        for w, weight in words.items():
            stem = next((w[:n] for n in STEM_LETTERS if w[:n] in stems), None)
            term = (w, weight) if stem is None else (stem + "*", stems[stem])
            if edits_allowed(w):
                for i in range(len(w) - 1):
                    swapped = w[:i] + w[i + 1] + w[i] + w[i + 2 :]
                    if swapped not in words:
                        self.swaps[swapped] = max(self.swaps.get(swapped, (*term, 1)), (*term, 1), key=lambda t: (t[1], t[0]))
            node = 0
            for c in w:
                self.room[node] = max(self.room[node], edits_allowed(w))
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                    self.room.append(0)
                    self.allowed.append(0)
                node = self.next[node][c]
            self.room[node] = max(self.room[node], edits_allowed(w))
            self.term[node], self.allowed[node] = term, edits_allowed(w)
        self.stems = stems
        self.sizes = sorted({len(s) for s in stems})
        self.states: dict[frozenset, int] = {frozenset(): 0}
        self.moves: list[dict[str, int]] = [{}]
        self.members: list[frozenset] = [frozenset()]
        self.accepts: list[tuple[str, float, int] | None] = [None]
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a set of (node, edits used), missing letters added."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            used = nodes[node] + 1
            for child in self.next[node].values():
                if used <= self.room[child] and used < nodes.get(child, 99):
                    nodes[child] = used
                    todo.append(child)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.members.append(key)
            ends = [(used, self.term[n]) for n, used in nodes.items() if self.term[n] and used <= self.allowed[n]]
            best = min(ends, key=lambda e: (e[0], -e[1][1], e[1][0]), default=None)
            self.accepts.append(best and (*best[1], best[0]))
        return self.states[key]

    def _move(self, state: int, c: str) -> int:
        new: dict[int, int] = {}
        for node, used in self.members[state]:
            for letter, child in self.next[node].items():
                cost = used + (letter != c)
                if cost <= self.room[child] and cost < new.get(child, 99):
                    new[child] = cost
            if used + 1 <= self.room[node] and used + 1 < new.get(node, 99):
                new[node] = used + 1
        self.moves[state][c] = to = self._state(new)
        return to

    def match(self, word: str) -> tuple[str, float, int] | None:
        """(term, weight, edits) of the nearest term, or none."""
        for n in self.sizes:
            if (weight := self.stems.get(word[:n])) is not None and len(word) >= n:
                return word[:n] + "*", weight, 0
        state = self.start
        for c in word:
            to = self.moves[state].get(c)
            state = self._move(state, c) if to is None else to
            if not state:
                return None
        return self.accepts[state]

    def spelt(self, word: str) -> tuple[str, float, int] | None:
        """As ``match``, but two swapped neighbouring letters are one edit."""
        found = self.match(word)
        return self.swaps.get(word, found) if found is None or found[2] > 1 else found


@dataclass
class Model:
    """What was learned: terms with weights, innocent look-alikes, and the scale of the score."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = frozenset()
    slope: float = 1.0
    bias: float = -3.0

    def __post_init__(self) -> None:
        self.trie: FuzzyTrie | None = None
        self.known: dict[str, tuple[str, float, int] | None] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("trie", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def hits(self, text: str) -> list[tuple[str, str, float, int]]:
        """(word, term, weight in its context, edits) of every term found in a text."""
        if self.trie is None:
            self.trie = FuzzyTrie(self.words, self.stems)
        low = text.lower()
        words, known = _WORD.findall(low), self.known
        if len(known) > 400_000:
            known.clear()
        for w in set(words).difference(known):
            found = self.trie.spelt(w)
            known[w] = None if found and found[2] and w in self.innocent else found
        at = [i for i, w in enumerate(words) if known[w]]
        if not at:
            return []
        wanted, out = set(at), []
        quote, quoted = 0, {}
        for i, m in enumerate(_WORD.finditer(low)):
            if i in wanted:
                quote_before = low.rfind("\n", 0, m.start()) + 1
                quote = low.count('"', quote_before, m.start())
                line_end = low.find("\n", m.end())
                quoted[i] = bool(quote % 2 and '"' in low[m.end() : line_end if line_end >= 0 else None]) or "“" in low[max(0, m.start() - 60) : m.start()].rsplit("”", 1)[-1]
        for i in at:
            near = words[max(0, i - WINDOW) : i] + words[i + 1 : i + 1 + WINDOW]
            factor = QUOTED if quoted[i] else REPORTED if REPORTING.intersection(near) else ADDRESSED if ADDRESSING.intersection(near) else 1.0
            term, weight, edits = known[words[i]]
            out.append((words[i], term, weight * factor * 0.8**edits, edits))
        return out

    def score(self, text: str | None) -> float:
        total = evidence((h[1], h[2]) for h in self.hits(text or ""))
        return float(1 / (1 + np.exp(-np.clip(self.slope * total + self.bias, -30, 30))))


def evidence(hits) -> float:
    """Each term counts once, with its weightiest use."""
    best: dict[str, float] = {}
    for term, weight in hits:
        best[term] = max(weight, best.get(term, 0.0))
    return sum(best.values())


def _sketch(text: str) -> int:
    """Equal for most near copies: the smallest hash among the text's five-word windows."""
    words = text.split()
    windows = map(" ".join, zip(*(words[i:] for i in range(5))))
    return min(map(xxhash.xxh32_intdigest, windows), default=xxhash.xxh32_intdigest(text))


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}


def choose_terms(counts: pd.DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """(words, stems) with weights, from candidate terms with their weight and toxic documents ``k``.

    A stem is kept if clearly more documents have it than any one word of it;
    longer stems that it covers are left out, while the words it covers stay,
    so that their misspellings are known.
    """
    weight, k = dict(zip(counts.term, counts.weight)), dict(zip(counts.term, counts.k))
    most = Counter()
    for t in weight:
        if t[-1] != "*":
            for n in STEM_LETTERS:
                most[t[:n]] = max(most[t[:n]], k[t])
    stems: dict[str, float] = {}
    for t in sorted((t for t in weight if t[-1] == "*"), key=lambda t: (len(t), t)):
        s = t[:-1]
        if k[t] >= 1.5 * most[s] and not any(s[:n] in stems for n in STEM_LETTERS):
            stems[s] = weight[t]
    return {t: w for t, w in weight.items() if t[-1] != "*"}, stems


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve, by Newton steps with a weak pull towards (1, -3)."""
    b, prior = np.array([1.0, -3.0]), np.array([1.0, -3.0])
    a = np.column_stack([x, np.ones(len(x))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        slope = a.T @ (y - p) - (b - prior)
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.eye(2), slope)
        b = b + step * min(1.0, 1.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return max(float(b[0]), 0.05), float(b[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Of more than ``sample`` labelled documents, those of the smallest hashes
    of doc_id are used. Without toxic labels the model finds nothing.
    """
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    sketch = F.pandas_udf(lambda t: t.map(_sketch), "long")
    rows = checkpointed(rows.select("toxic", "text", sketch("text").alias("sketch")).dropDuplicates(["sketch", "toxic"]).select("toxic", "text"))
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad:
        return Model()

    def count(batches):
        for b in batches:
            k, n = Counter(), Counter()
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                (k if toxic == 1 else n).update(_terms(text))
            terms = list(k | n)
            columns = [pa.array(terms, pa.string()), pa.array([k[t] for t in terms], pa.int64()), pa.array([n[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "k", "n"])

    totals = rows.mapInArrow(count, "term string, k long, n long").groupBy("term").agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
    k, n = F.col("k"), F.col("n")
    weight = F.log((k + 0.5) / (bad + 1)) - F.log((n + 0.5) / (good + 1))
    expected = (k + n) * bad / (bad + good)
    ratio = 2 * (k * F.log(k / expected) + F.when(n > 0, n * F.log(n / ((k + n) * good / (bad + good)))).otherwise(0)) if good else k * 0.0
    told = totals.where(k > 0).select("term", "k", weight.alias("weight"), ratio.alias("evidence"))
    told = told.where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
    model = Model(*choose_terms(told.orderBy(F.desc("evidence"), "term").limit(CANDIDATES).toPandas()))

    hit = pa.list_(pa.struct([("word", pa.string()), ("term", pa.string()), ("weight", pa.float64()), ("edits", pa.int32())]))

    def find(batches):
        for b in batches:
            found = [[dict(zip(("word", "term", "weight", "edits"), h)) for h in model.hits(t)] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, hit)], names=["toxic", "hits"])

    schema = "toxic int, hits array<struct<word:string,term:string,weight:double,edits:int>>"
    found = [(r.toxic, r.hits) for r in rows.mapInArrow(find, schema).toLocalIterator()]
    model.innocent = frozenset(h.word for toxic, hits in found if not toxic for h in hits if h.edits)
    sums = np.array([evidence((h.term, h.weight) for h in hits if h.word not in model.innocent or not h.edits) for _, hits in found])
    model.slope, model.bias = _fit(sums, np.array([t for t, _ in found], dtype=float))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row, from its whole text.

    Null and empty texts score as texts without hits; repeated rows score
    alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in batches:
            scores = [shared.value.score(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores, type=pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def reject(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``; nothing is shuffled."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches):
        for b in batches:
            yield b.filter(pa.array([shared.value.score(t.as_py()) < threshold for t in b.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """One document in four, by a checksum of its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of all documents, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    found = score(docs, learn(docs.where(~held_out()), labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
