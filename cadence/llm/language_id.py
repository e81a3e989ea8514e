"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams (one
to three letters, word borders included). A document's own most frequent
n-grams are compared with it by the out-of-place distance: how far each
n-gram's rank in the document is from its rank in the profile, and the
longest distance for one that the profile lacks. The nearest profile wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE_SIZE = 300
#: Labelled documents that the profiles are learned from, at most; drawn by a hash of doc_id.
TRAINING_DOCS = 20_000
#: What a text without letters is called.
UNKNOWN = "und"

# Every code point to its lower-case letter, or to a space if it is no letter.
_LETTERS = np.full(0x110000, 32, dtype="<u4")


def _fill_letters() -> None:
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            _LETTERS[c] = ord(low) if len(low) == 1 else c


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram codes, counts) of a text; a code packs up to three letters of 21 bits."""
    if _LETTERS[97] == 32:
        _fill_letters()
    points = _LETTERS[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), dtype="<u4")]
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32)
    c = points[keep].astype(np.int64)
    two = (c[:-1] << 21) | c[1:]
    three = (two[:-1] << 21) | c[2:]
    # A space on its own, or in the middle of three letters, says nothing about words.
    return np.unique(np.concatenate([c[c != 32], two, three[c[1:-1] != 32]]), return_counts=True)


def top_ranks(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes in order; ties go by code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        some = counts >= least
        codes, counts = codes[some], counts[some]
    return codes[np.lexsort((codes, -counts))][:size]


class Profiles:
    """The learned languages' ranks, ready to be compared with documents."""

    def __init__(self, ranked: dict[str, list[int]], size: int) -> None:
        self.names, self.size = sorted(ranked), size
        codes = [np.array(ranked[n][:size], dtype=np.int64) for n in self.names]
        self.order = [np.argsort(c) for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.order)]

    def distances(self, top: np.ndarray) -> np.ndarray:
        """Out-of-place distance to each language, as a share of the longest possible."""
        place, out = np.arange(len(top)), []
        for codes, order in zip(self.codes, self.order):
            at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
            out.append(np.where(codes[at] == top, np.abs(order[at] - place), self.size).mean() / self.size)
        return np.array(out)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1."""
        codes, counts = ngrams(text)
        if not len(self.names) or not np.any((codes > 32) & (codes < 0x110000)):
            return UNKNOWN, 0.0
        far = self.distances(top_ranks(codes, counts, self.size))
        best = int(np.argmin(far))
        return self.names[best], float(1 - far[best])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, sample: int = TRAINING_DOCS) -> Profiles:
    """Profiles of the languages in ``lang``, from ``text``.

    Of more than ``sample`` labelled rows, those of the smallest hashes of
    doc_id are used. Their n-grams are counted in the tasks and added up by
    Spark; only each language's ``size`` best reach the driver.
    """
    chosen = labelled.where("lang is not null and text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").where("lang is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))

    def count(batches):
        for b in batches:
            grams: dict[str, list] = {}
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                grams.setdefault(lang, []).append(ngrams(text))
            for lang, got in grams.items():
                codes, at = np.unique(np.concatenate([g[0] for g in got]), return_inverse=True)
                n = np.bincount(at, np.concatenate([g[1] for g in got]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)], names=["lang", "code", "n"])

    totals = rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    ranked: dict[str, list[int]] = {}
    for r in totals.withColumn("r", rank).where(F.col("r") <= size).orderBy("lang", "r").toLocalIterator():
        ranked.setdefault(r.lang, []).append(r.code)
    return Profiles(ranked, size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text.

    Texts that are null or hold no letter get ``und`` and score 0, and so do
    all texts if no language was learned. Ties between languages go to the
    first name. Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches):
        for b in batches:
            got = [profiles.predict(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([g[0] for g in got], type=pa.string()), pa.array([g[1] for g in got], type=pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents; one in three, by a checksum of doc_id, is held out of learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
