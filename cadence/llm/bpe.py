"""Byte-level BPE: texts to token ids and back, merging by a segment tree.

A piece of text is a row of byte tokens. The leaves of a segment tree hold,
for every byte position, the rank of the pair that starts there; inner nodes
hold the leftmost smallest rank below them, so the root names the next merge.
A merge changes three leaves (the merged pair, the pair before it and the one
it swallowed), and each change climbs a logarithmic number of nodes. Pieces
of similar length are merged side by side, one array row per piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces remembered by one Python worker before it starts afresh.
REMEMBERED = 300_000
#: Longer pieces are merged one by one.
SIDE_BY_SIDE = 128


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    return {base64.b64decode(a): int(b) for a, b in map(str.split, filter(None, lines))}


class Encoder:
    """Encodes and decodes with one vocabulary; built once per Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.find = regex.compile(pattern).findall
        self.size = max(ranks.values()) + 1
        self.token = [b""] * self.size
        for t, r in ranks.items():
            self.token[r] = t
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for t, r in ranks.items():
            for cut in range(1, len(t)):
                a, b = ranks.get(t[:cut]), ranks.get(t[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = r
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs) + [2**62], dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)] + [0], dtype=np.int64)
        self.known: dict[str, tuple[list[int], str]] = {}

    def _ranks(self, a: np.ndarray, b: np.ndarray, none: int) -> np.ndarray:
        """The rank of each pair of tokens, ``none`` where they don't merge."""
        key = a * self.size + b
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], none)

    def merge_rows(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Token ids of each piece of at most ``width`` (a power of two) bytes."""
        n, none = len(pieces), self.size * width
        sizes = np.array([len(p) for p in pieces])
        data = np.zeros((n, width + 1), dtype=np.int64)
        inside = np.arange(width) < sizes[:, None]
        data[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), none, dtype=np.int64)
        paired = np.arange(1, width) < sizes[:, None]
        rank = self._ranks(data[:, : width - 1][paired], data[:, 1:width][paired], -1)
        place = np.nonzero(paired)[1]
        tree[:, width : 2 * width - 1][paired] = np.where(rank < 0, none, rank * width + place)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        alive = inside.copy()

        def put(row, leaf, value):
            node = leaf + width
            tree[row, node] = value
            while len(node) and node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            best = tree[row, 1]
            at, merged = best % width, best // width
            gone = after[row, at]
            right = after[row, gone]
            data[row, at] = merged
            alive[row, gone] = False
            after[row, at] = right
            before[row, np.minimum(right, width)] = at
            put(row, gone, none)
            more = right < sizes[row]
            value = np.full(len(row), none)
            r = self._ranks(merged[more], data[row[more], right[more]], -1)
            value[more] = np.where(r < 0, none, r * width + at[more])
            put(row, at, value)
            left = before[row, at]
            more = left >= 0
            r = self._ranks(data[row[more], left[more]], merged[more], -1)
            put(row[more], left[more], np.where(r < 0, none, r * width + left[more]))
            row = row[tree[row, 1] < none]
        ids, ends = data[:, :width][alive].tolist(), np.cumsum(alive.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def merge_one(self, piece: bytes) -> list[int]:
        """Token ids of one long piece, by the same tree over plain lists."""
        n, width = len(piece), 1 << max(1, (len(piece) - 1).bit_length())
        none, pairs, size = self.size * width, self.pairs, self.size
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)

        def value(at: int, right: int) -> int:
            r = pairs.get(ids[at] * size + ids[right]) if right < n else None
            return none if r is None else r * width + at

        def put(at: int, v: int) -> None:
            node = at + width
            tree[node] = v
            while node > 1:
                v = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == v:
                    break
                tree[node] = v

        for i in range(n):
            tree[width + i] = value(i, i + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            merged, at = divmod(tree[1], width)
            gone = after[at]
            right = after[gone]
            ids[at], ids[gone], after[at] = merged, -1, right
            if right < n:
                before[right] = at
            put(gone, none)
            put(at, value(at, right))
            if before[at] >= 0:
                put(before[at], value(before[at], at))
        return [i for i in ids if i >= 0]

    def learn(self, pieces: set[str]) -> None:
        """Encodes the pieces not seen before, grouped by length."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        by_width: dict[int, list[str]] = {}
        for p in pieces:
            if p not in self.known:
                size = len(p.encode("utf-8", "replace"))
                by_width.setdefault(max(2, 1 << (size - 1).bit_length()), []).append(p)
        for width, some in by_width.items():
            for at in range(0, len(some), 1 << 13):
                part = some[at : at + (1 << 13)]
                data = [p.encode("utf-8", "replace") for p in part]
                found = self.merge_rows(data, width) if width <= SIDE_BY_SIDE else map(self.merge_one, data)
                self.known.update((p, (ids, " ".join(map(str, ids)))) for p, ids in zip(part, found))

    def encode_all(self, texts: list[str]) -> list[tuple[list[int], str]]:
        """Token ids of each text, as numbers and as text joined by spaces."""
        cut = [self.find(t) for t in texts]
        self.learn(set().union(*cut))
        out = []
        for pieces in cut:
            got = [self.known[p] for p in pieces]
            out.append((list(chain.from_iterable(g[0] for g in got)), " ".join([g[1] for g in got])))
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


_ENCODERS: dict[str, Encoder] = {}


def _encoder(shared, name: str) -> Encoder:
    """This Python worker's encoder for a broadcast vocabulary."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(*shared.value)
    return _ENCODERS[name]


def _texts(column: pa.Array, limit: int = 1 << 20):
    """Texts of a batch, a few at a time; null is empty."""
    some, size = [], 0
    for t in column:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= limit:
            yield some
            some, size = [], 0
    if some:
        yield some


def _shared(spark: SparkSession, vocabulary: str, pattern: str):
    ranks = read_ranks(spark, vocabulary)
    name = hashlib.sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest()
    return spark.sparkContext.broadcast((ranks, pattern)), name


def encode(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, in row order.

    ``vocabulary`` is the path of a rank file (its size is that of the
    vocabulary, so it is broadcast). Null and empty texts have no ids;
    repeated rows are encoded alike; other columns are ignored.
    """
    shared, name = _shared(docs.sparkSession, vocabulary, pattern)

    def run(batches):
        coder = _encoder(shared, name)
        for b in batches:
            ids = [x for some in _texts(b.column(1)) for x, _ in coder.encode_all(some)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, type=pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, data): the bytes that each row's ``ids`` stand for; null ids give none."""
    shared, name = _shared(encoded.sparkSession, vocabulary, pattern)

    def run(batches):
        coder = _encoder(shared, name)
        for b in batches:
            data = [coder.decode(x.as_py() or []) for x in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(data, type=pa.binary())], names=["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, data binary")


def round_trip(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, keep_ids: bool = False) -> DataFrame:
    """Encodes and decodes each text in one pass over the table.

    Returns doc_id, n_tokens, the SHA-256 of the ids (as decimals joined by
    one space) and of the decoded bytes and, with ``keep_ids``, the ids. A
    null text is encoded like an empty one. Nothing is shuffled, and unless
    they are asked for the ids, larger than the text, never leave the task.
    """
    shared, name = _shared(docs.sparkSession, vocabulary, pattern)

    def run(batches):
        coder = _encoder(shared, name)
        for b in batches:
            n, ids_hash, data_hash, kept = [], [], [], []
            for some in _texts(b.column(1)):
                for ids, said in coder.encode_all(some):
                    n.append(len(ids))
                    ids_hash.append(hashlib.sha256(said.encode()).hexdigest())
                    data_hash.append(hashlib.sha256(coder.decode(ids)).hexdigest())
                    kept.append(pa.scalar(ids, pa.list_(pa.int32())) if keep_ids else None)
            columns = {"doc_id": b.column(0), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids_hash, pa.string()), "decoded_sha256": pa.array(data_hash, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(kept, pa.list_(pa.int32()))} if keep_ids else {}))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for all documents."""
    return round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary or tokenizer_file())
