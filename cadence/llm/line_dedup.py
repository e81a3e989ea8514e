"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity, so two similar
lines share one of their first, rare words (prefix filter). Under each such
word, lines meet; sizes and the word's places in both bound how similar they
can be (length and positional filters), and so does a sketch of each set: the
parities of 64 groups of words, 256 for long lines. The words of the pairs left
are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import arrow, mix, text_blocks, words_of
from cadence.session import stored

SIMILARITY = 0.8
#: Slots of the table of word counts; its size is fixed and words that share a slot share a rank.
SLOT_BITS = 21
#: Occurrences of a word from which its lines are compared by several tasks.
GROUP_ROWS = 100_000
#: Earlier lines proposed per line and word at first: few if the nearest sketch leaves little doubt,
#: else more. A line that none of them matches gets all.
PROPOSED, DOUBTFUL = 2, 64
#: Share of the allowed difference up to which a pair's sketches leave little doubt.
CLEAR = 0.4
#: Words from which a line has the wider sketch.
LONG = 64

_POSTING = pa.schema([("key", pa.int64()), ("info", pa.int64()), ("sketch", pa.int64()), ("wide1", pa.int64()), ("wide2", pa.int64()), ("wide3", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int32())])
_PAIR = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("first_doc", pa.int64()), ("first_line", pa.int32()), ("more", pa.int64())])


#: Level of a slot whose only word occurs once: no two lines share it.
ONCE = 8
#: ``info`` of a row that stands for a whole line, to meet equal ones, and of one for a line that is a known copy.
WHOLE, COPY = 0, -1


def _slots(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def word_levels(docs: DataFrame) -> np.ndarray:
    """How frequent the words of each slot are in all documents, as a rounded logarithm."""

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for b in batches:
            held = []
            for _, texts in text_blocks(b.column(0).to_pylist(), (t.as_py() for t in b.column(1))):
                held.append(_slots(words_of(np.frombuffer(b"\n".join(texts), dtype=np.uint8))[2]))
            total += np.bincount(np.concatenate(held), minlength=len(total)) if held else 0
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(total[slot])], names=["slot", "n"])

    counts = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = stored(counts.select("slot", F.floor(8 * F.log2(F.col("n") + 1)).cast("short").alias("level")), "word_levels").toArrow()
    levels = np.zeros(1 << SLOT_BITS, dtype=np.uint16)
    levels[found.column("slot").to_numpy()] = found.column("level").to_numpy()
    return levels


class Lines:
    """The lines of a block of texts as sets of words, the rarest words first."""

    def __init__(self, texts: list[bytes], levels: np.ndarray | None) -> None:
        data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        starts, _, h = words_of(data)
        breaks = np.flatnonzero(data == 10)
        line = np.searchsorted(breaks, starts)
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        first_line = np.searchsorted(breaks, text_starts)
        # The word's rank: its level above the rest of its hash, so that ties have an order too.
        level = levels[_slots(h)].astype(np.uint64) if levels is not None else np.uint64(0)
        word = (level << np.uint64(54)) | (h >> np.uint64(10))
        if len(breaks) < 1 << 20:  # the line's number and the first bits of the rank fit one key
            order = np.argsort((line.astype(np.uint64) << np.uint64(44)) | (word >> np.uint64(20)))
        else:
            order = np.lexsort((word, line))
        word, line = word[order], line[order]
        new = np.ones(len(word), dtype=bool)
        new[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
        self.word, owner = word[new], line[new]
        self.begin = np.flatnonzero(np.diff(owner, prepend=-1))
        self.size = np.diff(np.append(self.begin, len(owner)))
        number = owner[self.begin]
        self.text = np.searchsorted(first_line, number, side="right") - 1
        self.line = number - first_line[self.text]
        if len(self.begin):
            plain = mix(self.word & np.uint64((1 << 54) - 1))
            self.sum = np.add.reduceat(plain, self.begin)
            bit, part = np.uint64(1) << (plain & np.uint64(63)), (plain >> np.uint64(6)) & np.uint64(3)
            self.sketch = np.bitwise_xor.reduceat(bit, self.begin)
            # Parts 1 to 3 of the wider sketch; part 0 is what they leave of the plain one.
            self.wide = [np.where(self.size >= LONG, np.bitwise_xor.reduceat(np.where(part == k, bit, 0), self.begin), 0) for k in (1, 2, 3)]


def _postings(shared):
    """A row for each rare word of each line, and one for the line.

    Of equal lines in a task only the first has these; each other one has a
    single row that says so.
    """

    def run(batches):
        levels, seen = shared.value, {}
        for b in batches:
            for ids, texts in text_blocks(b.column(0).to_pylist(), (t.as_py() for t in b.column(1))):
                x = Lines(texts, levels)
                if not len(x.begin):
                    continue
                doc = np.array(ids, dtype=np.int64)[x.text]
                if len(seen) > 1_000_000:
                    seen.clear()
                fresh, copy = np.ones((2, len(doc)), dtype=bool)
                for i, (s, place) in enumerate(zip(zip(x.sum.tolist(), x.sketch.tolist()), zip(doc.tolist(), x.line.tolist()))):
                    if (before := seen.get(s)) is not None and before <= place:
                        fresh[i], copy[i] = False, before < place
                    else:
                        seen[s], copy[i] = place, False
                for some, info in ((fresh, WHOLE), (copy, COPY)):
                    none, places = np.zeros(int(some.sum()), dtype=np.int64), mix(doc[some].view(np.uint64) + x.line[some].astype(np.uint64))
                    key = x.sum[some] if info == WHOLE else places
                    yield arrow(_POSTING, key.view(np.int64), none + info, x.sketch[some].view(np.int64), none, none, none, doc[some], x.line[some])
                taken = np.flatnonzero(fresh & (x.size > 3))  # smaller sets have no similar ones but equals
                size = x.size[taken]
                prefix = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
                line = np.repeat(taken, prefix)
                place = np.arange(len(line)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                word = x.word[x.begin[line] + place]
                common = word >> np.uint64(54) > ONCE
                line, place, word = line[common], place[common], word[common]
                info = (x.size[line] << 32) | (place << 2)
                blocks = (2.0 ** ((word >> np.uint64(54)).astype(float) / 8) / GROUP_ROWS).astype(np.int64) + 1
                yield from _deal(word, info, [s[line] for s in (x.sketch, *x.wide)], doc[line], x.line[line].astype(np.int32), blocks)

    return run


def _deal(word, info, sketches, doc, line, blocks):
    """The rows, with those of very frequent words repeated for each cell of two blocks."""
    at = np.repeat(np.arange(len(word)), blocks)
    other = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    many = blocks[at]
    own = (mix(doc[at].view(np.uint64) * np.uint64(31) + line[at].astype(np.uint64)) % many.astype(np.uint64)).astype(np.int64)
    cell = np.minimum(own, other) * many + np.maximum(own, other)
    side = np.where(own == other, 0, np.where(own < other, 1, 2))
    key = np.where(many > 1, mix(word[at] + cell.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), word[at])
    columns = (key.view(np.int64), info[at] | side, *(s[at].view(np.int64) for s in sketches), doc[at], line[at])
    yield arrow(_POSTING, *columns)


def _meet(limit: int | None):
    """Pairs of a later and an earlier line under one key; the key's rows arrive together, by size.

    A line whose words an earlier one has exactly is paired with none: it needs no check.
    ``more`` is the key if it holds further candidates for the later line. A
    last column can say for which later lines pairs are asked.
    """

    def run(batches):
        held = None
        for b in batches:
            t = [c.to_numpy(zero_copy_only=False) for c in b.columns]
            if held is not None:
                t = [np.concatenate(x) for x in zip(held, t)]
            last = np.flatnonzero(t[0] != t[0][-1])
            cut = int(last[-1]) + 1 if len(last) else 0
            held = [x[cut:] for x in t]
            yield from compare(*(x[:cut] for x in t))
        if held is not None:
            yield from compare(*held)

    def compare(key, info, sketch, wide1, wide2, wide3, doc, line, asked=None):
        lines = info <= WHOLE
        if lines.any():
            yield copies(*(c[lines] for c in (key, info, sketch, doc, line)))
            key, info, sketch, wide1, wide2, wide3, doc, line = (c[~lines] for c in (key, info, sketch, wide1, wide2, wide3, doc, line))
            asked = None if asked is None else asked[~lines]
        size, place, side = info >> 32, (info >> 2) & 0x3FFFFFFF, info & 3
        sketch, wide1, wide2, wide3 = (w.view(np.uint64) for w in (sketch, wide1, wide2, wide3))
        at, far = np.arange(max(0, len(key) - 1)), 1
        got, count = [], np.zeros(len(key), dtype=np.int64)
        while len(at):
            at = at[: np.searchsorted(at, len(key) - far)]
            to = at + far
            # Sizes grow along a key, so a pair too unlike in size has none better behind it.
            near = (key[at] == key[to]) & (size[at] >= SIMILARITY * size[to] - 1e-9)
            at, to = at[near], to[near]
            both = size[at] + size[to]
            shared = np.ceil(SIMILARITY / (1 + SIMILARITY) * both - 1e-9)
            # Under the first word that two lines share, all they share is still to come.
            fits = (np.minimum(size[at] - place[at], size[to] - place[to]) >= shared) & ((side[at] == 0) | (side[at] != side[to]))
            a, b, most = at[fits], to[fits], (both - 2 * shared)[fits]
            differ = np.bitwise_count(sketch[a] ^ sketch[b]).astype(np.int64)
            fits = differ <= most
            a, b, most, differ = a[fits], b[fits], most[fits], differ[fits]
            if len(a):
                long = np.flatnonzero((size[a] >= LONG) & (size[b] >= LONG))
                parts = [w[a[long]] ^ w[b[long]] for w in (wide1, wide2, wide3)]
                parts.append(sketch[a[long]] ^ sketch[b[long]] ^ parts[0] ^ parts[1] ^ parts[2])
                differ[long] = sum(np.bitwise_count(p).astype(np.int64) for p in parts)
                fits = differ <= most
                a, b, most, differ = a[fits], b[fits], most[fits], differ[fits]
                later = (doc[a] > doc[b]) | ((doc[a] == doc[b]) & (line[a] > line[b]))
                a, b = np.where(later, a, b), np.where(later, b, a)
                if asked is not None:
                    a, b, most, differ = (x[asked[a]] for x in (a, b, most, differ))
                np.add.at(count, a, 1)
                got.append((a, b, differ / np.maximum(most, 1)))
            far += 1
            if got and (far % 64 == 0 or not len(at)):
                got = [best(*(np.concatenate(c) for c in zip(*got)))]
        if got:
            a, b, _ = best(*(np.concatenate(c) for c in zip(*got)))
            more = count[a] > np.bincount(a, minlength=len(key))[a]
            yield arrow(_PAIR, doc[a], line[a], doc[b], line[b], pa.array(key[a], mask=~more))

    def copies(key, info, sketch, doc, line):
        order = np.lexsort((line, doc, sketch, info, key))
        key, info, sketch, doc, line = (c[order] for c in (key, info, sketch, doc, line))
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (info[1:] != info[:-1]) | (sketch[1:] != sketch[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        again = (info == COPY) | (doc != doc[first]) | (line != line[first])
        doc, line = doc[again], line[again]
        return arrow(_PAIR, doc, line, *(pa.nulls(len(doc), t) for t in (pa.int64(), pa.int32(), pa.int64())))

    def best(a, b, d):
        """The pairs of least difference for each later line."""
        if not limit:
            return a, b, d
        order = np.lexsort((b, d, a))
        a, b, d = a[order], b[order], d[order]
        start = np.flatnonzero(np.diff(a, prepend=-1))
        length = np.diff(np.append(start, len(a)))
        rank = np.arange(len(a)) - np.repeat(start, length)
        keep = rank < np.repeat(np.where(d[start] <= CLEAR, limit, max(limit, DOUBTFUL)), length)
        return a[keep], b[keep], d[keep]

    return run


def _alike(batches):
    """The later lines of pairs whose sets of words reach the similarity."""
    for b in batches:
        keep = []
        for one, other in zip(b.column(2), b.column(3)):
            x, y = (set(t.as_py().encode("utf-8", "replace").split()) for t in (one, other))
            shared = len(x & y)
            keep.append(shared >= SIMILARITY * (len(x) + len(y) - shared) - 1e-9)
        yield b.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The (doc_id, line) whose words reach the similarity with those of the earlier line of a pair."""
    ends = pairs.select("doc_id", "line").union(pairs.select("first_doc", "first_line")).distinct()
    asked = ends.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).join(asked, "doc_id")
    said = texts.select("doc_id", "lines", F.posexplode(F.split("text", "\n")).alias("line", "said")).where(F.array_contains("lines", F.col("line")))
    said = stored(said.select("doc_id", "line", "said"), "candidate_lines")
    first = said.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), F.col("said").alias("first_said"))
    both = pairs.join(said, ["doc_id", "line"]).join(first, ["first_doc", "first_line"])
    return both.select("doc_id", "line", "said", "first_said").mapInArrow(_alike, "doc_id long, line int").distinct()


def later_matches(docs: DataFrame) -> DataFrame:
    """(doc_id, line): lines, numbered from 0, of which an earlier one has similar words.

    Earlier is a smaller doc_id, or an earlier line of the same text; lines
    are judged on the texts as given. Similar sets of words have a Jaccard
    index of ``SIMILARITY`` at least. Lines without words match nothing, and
    rows without a doc_id, which have no place in the order, are not compared.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).where("doc_id is not null")
    levels = spark.sparkContext.broadcast(word_levels(rows))
    posted = rows.mapInArrow(_postings(levels), "key long, info long, sketch long, wide1 long, wide2 long, wide3 long, doc_id long, line int")
    kind = "doc_id long, line int, first_doc long, first_line int, more long"

    def met(some: DataFrame, limit: int | None) -> DataFrame:
        found = some.repartition("key").sortWithinPartitions("key", "info").mapInArrow(_meet(limit), kind)
        return stored(found.groupBy("doc_id", "line", "first_doc", "first_line").agg(F.collect_set("more").alias("more")), "line_pairs")

    pairs = met(posted, PROPOSED)
    copies, pairs = pairs.where("first_doc is null").select("doc_id", "line"), pairs.where("first_doc is not null")
    similar = stored(_verified(docs, pairs), "similar_lines")
    # A line of many near copies has candidates under each of its words, but most such lines are settled by now.
    unsure = pairs.join(similar, ["doc_id", "line"], "left_anti").select("doc_id", "line", F.explode("more").alias("key")).distinct()
    # Mostly few rows, which needn't shuffle the others.
    unsure = stored(unsure, "unsure_lines")
    if not unsure.isEmpty():
        under = posted.join(unsure.select("key").distinct(), "key", "left_semi")
        asked = under.join(unsure.withColumn("asked", F.lit(True)), ["key", "doc_id", "line"], "left")
        rest = met(asked.select(*posted.columns, F.coalesce("asked", F.lit(False)).alias("asked")), None)
        similar = similar.union(stored(_verified(docs, rest), "similar_lines"))
    return copies.union(similar).distinct()


def remove_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the later ones of similar lines taken out of ``text``; all columns and rows stay.

    Null texts stay null, and a text may become empty. ``doc_id`` is unique;
    rows without one stay as they are.
    """
    gone = later_matches(docs).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("line").alias("_gone"))
    kept = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda s, i: ~F.array_contains("_gone", i))
    out = docs.join(gone, F.col("doc_id").cast("long") == F.col("_doc"), "left")
    return out.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).select(*docs.columns)


def similar_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of lines that go and their numbers, from 0."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    gone = later_matches(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("removed"))
    none = F.array().cast("array<int>")
    return docs.select("doc_id").join(gone, "doc_id", "left").select("doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", none).alias("removed"))
