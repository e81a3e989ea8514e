"""Removal of passages that occur before, by super-k-mers of words.

Every window of ``WINDOW`` consecutive words is judged. A window's minimiser
is the smallest hash among its groups of ``GROUP`` words; equal windows have
equal minimisers. Consecutive windows that share one form a run, whose words
are one string, and the minimiser is its bucket.

Most runs need no comparison: nothing else is in their bucket, or only copies
of the same string. So a first shuffle carries a digest of each run's string
instead of its words. It settles copies, and finds the runs that meet other
strings. Only those travel packed to their bucket, where equal windows meet
and all but the earliest are marked. A word goes if a marked window covers it.

A frequent phrase can be the minimiser of very many different windows. The
windows of such minimisers are dealt out one by one, by digests of all their
words, so no task gets all that share the phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import arrow, mix, powers, text_blocks, words_of

WINDOW = 20
GROUP = 6
#: Runs that a task remembers, so that copies it meets again are settled at once.
REMEMBERED = 200_000
#: Runs of windows from which a minimiser's windows are dealt out one by one.
BUCKET_ROWS = 50_000
#: The most minimisers treated so. Any other has fewer runs than this part of all runs.
FREQUENT = 100_000
#: One run in so many is counted to find these minimisers; the count decides where windows meet, not whether.
COUNTED = 16
#: Odd factors of two independent digests of word sequences.
_DIGESTS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

#: ``windows`` is negative if some of a run's windows may be equal.
_RUN = pa.schema([("bucket", pa.int64()), ("said", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
#: Runs that are repeats, without a bucket, and runs to be compared in theirs.
_NOTE = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("bucket", pa.int64())])
_PACKED = pa.schema([("bucket", pa.int64()), ("packed", pa.binary()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
_MARKED = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


class Runs:
    """The runs of windows of a block of texts, in order."""

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        starts, _, self.words = words_of(data)
        self.first = np.zeros(0, dtype=np.int64)
        self._sums: dict[int, np.ndarray] = {}
        if len(self.words) < WINDOW:
            return
        at = np.arange(len(self.words) - GROUP + 1)
        self.groups = self.digest(at, at + GROUP)
        low, size, span = self.groups, 1, WINDOW - GROUP + 1
        while 2 * size <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        n = len(self.words) - WINDOW + 1
        low = np.minimum(low[:n], low[span - size :][:n])
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
        new = np.ones(len(whole), dtype=bool)
        new[1:] = (low[whole[1:]] != low[whole[:-1]]) | (whole[1:] != whole[:-1] + 1) | (text[whole[1:]] != text[whole[:-1]])
        begin = np.flatnonzero(new)
        #: Per run its first word in the block, number of windows, minimiser, text, and first word in the text.
        self.first, self.windows = whole[begin], np.diff(np.append(begin, len(whole)))
        self.minimiser, self.text = low[self.first], text[self.first]
        self.start = self.first - np.searchsorted(text, np.arange(len(texts)))[self.text]

    def digest(self, first: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """A digest of each sequence of words, from running sums over the block."""
        base = _DIGESTS[which]
        if which not in self._sums:
            self._sums[which] = np.zeros(len(self.words) + 1, dtype=np.uint64)
            np.cumsum(self.words * powers(base, len(self.words)), out=self._sums[which][1:])
        sums = self._sums[which]
        return mix((sums[end] - sums[first]) * powers(pow(base, -1, 2**64), len(sums))[first])

    def twice(self) -> np.ndarray:
        """Whether a run has its minimiser twice; no other can hold equal windows itself."""
        wide = self.windows + WINDOW - GROUP
        begins = np.cumsum(wide) - wide
        inside = np.arange(wide.sum()) + np.repeat(self.first - begins, wide)
        return np.add.reduceat(self.groups[inside] == np.repeat(self.minimiser, wide), begins, dtype=np.int64) > 1


def _blocks(batches):
    for b in batches:
        for ids, texts in text_blocks(b.column(0).to_pylist(), (t.as_py() for t in b.column(1))):
            runs = Runs(texts)
            if len(runs.first):
                yield np.array(ids, dtype=np.int64)[runs.text], runs


def _count(batches):
    """The minimisers of a random share of the runs."""
    random = np.random.default_rng(1)
    for _, runs in _blocks(batches):
        some = runs.minimiser[random.random(len(runs.first)) * COUNTED < 1]
        yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64))], names=["bucket"])


def frequent_minimisers(rows: DataFrame) -> np.ndarray:
    """The minimisers of about ``BUCKET_ROWS`` runs or more, the ``FREQUENT`` most frequent at most."""
    counts = rows.mapInArrow(_count, "bucket long").groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    most = counts.where(F.col("n") * COUNTED >= BUCKET_ROWS).orderBy(F.desc("n"), "bucket").limit(FREQUENT)
    return np.sort(most.select("bucket").toArrow().column("bucket").to_numpy())


def _digests(shared):
    """A row for each run, or for each window of frequent minimisers.

    A run that came earlier in this task is settled: it has 0 for ``said``,
    needs no certain bucket, and goes as one row with settled runs beside it.
    """

    def run(batches):
        frequent = shared.value
        seen: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, x in _blocks(batches):
            said = x.digest(x.first, x.first + x.windows + WINDOW - 1) | np.uint64(1)
            if len(seen) > REMEMBERED:
                seen.clear()
            settled = np.zeros(len(doc), dtype=bool)
            for i, (s, place) in enumerate(zip(zip(x.minimiser.tolist(), said.tolist()), zip(doc.tolist(), x.start.tolist()))):
                before = seen.get(s)
                if before is not None and before < place:
                    settled[i] = True
                else:
                    seen[s] = place
            alone = np.isin(x.minimiser.view(np.int64), frequent) & ~settled
            packed = ~alone & ~settled
            windows = np.where(x.twice(), -x.windows, x.windows)
            yield arrow(_RUN, *(c[packed] for c in (x.minimiser.view(np.int64), said.view(np.int64), doc, x.start, windows)))
            if settled.any():
                at = np.flatnonzero(settled)
                new = np.ones(len(at), dtype=bool)
                new[1:] = (x.text[at[1:]] != x.text[at[:-1]]) | (x.start[at[1:]] != x.start[at[:-1]] + x.windows[at[:-1]])
                begin = np.flatnonzero(new)
                at, windows = at[begin], np.add.reduceat(x.windows[at], begin)
                bucket = mix(doc[at].view(np.uint64) * np.uint64(31) + x.start[at].astype(np.uint64))
                yield arrow(_RUN, bucket.view(np.int64), np.zeros(len(at), dtype=np.int64), doc[at], x.start[at], windows)
            if alone.any():
                at = np.repeat(np.flatnonzero(alone), x.windows[alone])
                step = np.arange(len(at)) - np.repeat(np.cumsum(x.windows[alone]) - x.windows[alone], x.windows[alone])
                first = x.first[at] + step
                bucket, said = x.digest(first, first + WINDOW, 1), x.digest(first, first + WINDOW) | np.uint64(1)
                yield arrow(_RUN, bucket.view(np.int64), said.view(np.int64), doc[at], x.start[at] + step, np.ones(len(at), dtype=np.int32))

    return run


def _sort_out(batches):
    """The runs that repeat an earlier one, and those whose bucket has other strings or that may repeat themselves.

    Rows arrive by bucket, digest and place. A string that is the first of its
    bucket waits until the next one shows whether it has company.
    """
    key = string = place = waiting = None
    for b in batches:
        if not len(b):
            continue
        bucket, said, doc, start, windows = (c.to_numpy() for c in b.columns)
        settled = said == 0
        # Settled runs share no bucket with others, so they needn't be told from first ones here.
        new_bucket, new_string = np.ones(len(b), dtype=bool), np.ones(len(b), dtype=bool)
        new_bucket[1:] = bucket[1:] != bucket[:-1]
        new_bucket[0] = bucket[0] != key
        new_string[1:] = new_bucket[1:] | (said[1:] != said[:-1])
        new_string[0] = new_bucket[0] or said[0] != string
        # Rows of the string's own earliest place are no repeats of it.
        firsts = np.flatnonzero(new_string)
        of = np.cumsum(new_string) - 1
        origin_doc, origin_start = (np.append(c[firsts], p)[of] for c, p in ((doc, place[0] if place else 0), (start, place[1] if place else 0)))
        again = settled | (~new_string & ((doc != origin_doc) | (start != origin_start)))
        yield arrow(_NOTE, doc[again], start[again], np.abs(windows[again]), pa.nulls(int(again.sum()), pa.int64()))
        firsts = firsts[~settled[firsts]]
        company = np.zeros(len(firsts), dtype=bool)
        if len(firsts):
            company |= ~new_bucket[firsts] | (windows[firsts] < 0)
            company[:-1] |= ~new_bucket[firsts[1:]]
            if waiting is not None and not new_bucket[firsts[0]]:
                yield arrow(_NOTE, *([v] for v in waiting))
            waiting = None
            if new_bucket[firsts[-1]] and not company[-1]:
                at = firsts[-1]
                waiting = doc[at], start[at], windows[at], bucket[at]
            at = firsts[company]
            yield arrow(_NOTE, doc[at], start[at], np.abs(windows[at]), bucket[at])
        key, string = bucket[-1], said[-1]
        if new_string.any():
            last = np.flatnonzero(new_string)[-1]
            place = doc[last], start[last]


def _pack(batches):
    """Per text, its repeats and the packed strings that are to be compared."""
    for b in batches:
        rows = []
        for doc, text, notes in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
            words = first = end = None
            for n in sorted(notes.as_py(), key=lambda n: n["start"]):
                start, windows = n["start"], n["windows"]
                if n["bucket"] is not None:
                    words = words or (text.as_py() or "").encode("utf-8", "replace").split()
                    if start + WINDOW <= len(words):  # else the run is of another row with this doc_id
                        rows.append((n["bucket"], b" ".join(words[start : start + windows + WINDOW - 1]), doc, start, windows))
                elif end is not None and start <= end:
                    end = max(end, start + windows)
                else:
                    if end is not None:
                        rows.append((doc * 31 % 2**61 + first, None, doc, first, end - first))
                    first, end = start, start + windows
            if end is not None:
                rows.append((doc * 31 % 2**61 + first, None, doc, first, end - first))
        if rows:
            yield arrow(_PACKED, *zip(*rows))


def _mark(batches):
    """Per bucket, the runs of windows that occur earlier; its rows arrive together, in order of place."""
    key, found = None, []
    windows: dict[tuple[bytes, ...], tuple[int, int]] = {}
    for b in batches:
        for bucket, packed, doc, start, count in zip(*(c.to_pylist() for c in b.columns)):
            if packed is None:
                found.append((doc, start, start + count - 1))
                continue
            if bucket != key:
                key = bucket
                windows.clear()
            words, run = packed.split(b" "), -1
            n = len(words) - WINDOW + 1
            for i, w in enumerate(zip(*(words[j : j + n] for j in range(WINDOW)))):
                place = (doc, start + i)
                if windows.setdefault(w, place) != place:
                    run = i if run < 0 else run
                elif run >= 0:
                    found.append((doc, start + run, start + i - 1))
                    run = -1
            if run >= 0:
                found.append((doc, start + run, start + n - 1))
        if found:
            yield arrow(_MARKED, *zip(*found))
            found = []


def repeated_windows(known: DataFrame) -> DataFrame:
    """(doc_id, first, last): runs of windows, by their first word's place, that occur earlier.

    ``known`` has the columns doc_id, a long without nulls, and text.
    """
    frequent = known.sparkSession.sparkContext.broadcast(frequent_minimisers(known))
    runs = known.mapInArrow(_digests(frequent), _ddl(_RUN)).repartition("bucket").sortWithinPartitions("bucket", "said", "doc_id", "start")
    notes = runs.mapInArrow(_sort_out, _ddl(_NOTE)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "bucket")).alias("notes"))
    packed = known.join(notes, "doc_id").select("doc_id", "text", "notes").mapInArrow(_pack, _ddl(_PACKED))
    return packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start").mapInArrow(_mark, _ddl(_MARKED))


def _cut(batches):
    """The words that no marked window covers."""
    for b in batches:
        total, removed, kept = [], [], []
        for text, runs in zip(b.column(1), b.column(2)):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            marks = runs.as_py()
            if marks:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                for name, more, step in (("first", 0, 1), ("last", WINDOW, -1)):
                    np.add.at(edge, np.minimum([m[name] + more for m in marks], len(words)), step)
                keep = np.cumsum(edge[:-1]) == 0
                rest = [w for w, k in zip(words, keep.tolist()) if k]
            else:
                rest = words
            total.append(len(words))
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(total, type=pa.int64()), pa.array(removed, type=pa.int64()), pa.array(kept, type=pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words of repeated windows.

    A window repeats if its words occur in the same order in a document of
    smaller doc_id, or earlier in the same one; windows are judged on the
    texts as given. ``kept`` has the other words, joined by single spaces.
    Words are split at ASCII white space and unchanged. Null texts have no
    words, texts shorter than a window stay whole, and other columns are
    ignored. ``doc_id`` is unique; rows that repeat one count as one document
    and share their marks.
    Rows without a doc_id have no place in the order: they are not compared
    and stay whole.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Both joins of the texts read the same rows by doc_id, so Spark shuffles these once.
    known = rows.where("doc_id is not null")
    marks = repeated_windows(known).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    marked = known.join(marks, "doc_id", "left").select("doc_id", "text", "runs")
    return marked.unionByName(rows.where("doc_id is null"), allowMissingColumns=True).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its words, how many were removed, and a digest of what is kept."""
    found = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
