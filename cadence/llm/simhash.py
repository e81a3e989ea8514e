"""Near-duplicate documents by SimHash fingerprints, linked through a pigeonring filter.

A document's fingerprint has 64 bits; two documents link when at most three
bits differ. Cut the 64 bits into eight segments on a ring. If at most three
bits differ in all, some segment starts a chain in which, for every length l
from 1 to 8, the first l segments differ in at most 3 * l / 8 bits (rounded
down: 0, 0, 1, 1, 1, 2, 2, 3). So its first two segments are equal, and one
half of the next three is too: 28 equal bits, which make a join key. Each
fingerprint travels under its 16 keys, pairs that meet under a key must keep
the whole chain of budgets, and the last budget is the full distance check.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import arrow, cells, components, local_stars
from cadence.session import checkpointed

SEGMENTS = 8
SEED = 42
#: Rows of one key that one task compares; larger groups are dealt out in blocks.
GROUP_ROWS = 2048

_PRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z; a bit is set
    when over half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        some = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held as a signed long."""

    def of(batches):
        for b in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], schema=_PRINTS)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, fingerprint long")


def _budgets(max_bits: int) -> np.ndarray:
    return np.arange(1, SEGMENTS + 1) * max_bits // SEGMENTS


def in_chain(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_bits: int = 3) -> np.ndarray:
    """Whether the chain of segments from ``start`` keeps every budget; the last one is the whole distance."""
    differ = a ^ b
    turn = (start * 8).astype(np.uint64)
    differ = np.where(turn == 0, differ, (differ << turn) | (differ >> (np.uint64(64) - np.maximum(turn, np.uint64(1)))))
    keep = np.ones(len(differ), dtype=bool)
    for used, budget in enumerate(_budgets(max_bits), 1):
        keep &= np.bitwise_count(differ >> np.uint64(64 - 8 * used)) <= budget
    return keep


def _keys(max_bits: int) -> F.Column:
    """The join keys of a fingerprint: start segment, its equal first bits, and one half of the rest."""
    if max_bits > 3:
        raise ValueError("the keys find all pairs of up to 3 differing bits only")
    fp, keys = F.col("fp"), []
    for i in range(SEGMENTS):
        turned = fp if i == 0 else F.shiftleft(fp, 8 * i).bitwiseOR(F.shiftrightunsigned(fp, 64 - 8 * i))
        head = F.shiftrightunsigned(turned, 48)
        for half in (0, 1):
            tail = F.shiftrightunsigned(turned, 36 - 12 * half).bitwiseAND(F.lit(0xFFF))
            keys.append(F.lit((2 * i + half) << 28).cast("long") + F.shiftleft(head, 12) + tail)
    return F.array(*keys)


def _links(max_bits: int):
    """Compares the rows of each key, which arrive next to each other, and yields a star per linked group."""

    def run(batches):
        held = None
        for b in batches:
            t = [c.to_numpy(zero_copy_only=False) for c in b.columns]
            if held is not None:
                t = [np.concatenate(x) for x in zip(held, t)]
            key, cell = t[0], t[1]
            last = np.flatnonzero((key != key[-1]) | (cell != cell[-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [x[cut:] for x in t]
            yield from compare(*(x[:cut] for x in t))
        if held is not None:
            yield from compare(*held)

    def compare(key, cell, side, fp):
        value, far, a, b = fp.view(np.uint64), 1, [], []
        at = np.arange(len(key) - 1)
        while len(at):
            at = at[: np.searchsorted(at, len(key) - far)]
            at = at[(key[at] == key[at + far]) & (cell[at] == cell[at + far])]
            # In a cell of two blocks, pairs within one block belong to that block's own cell.
            met = at[(side[at] < 0) | (side[at] != side[at + far])]
            met = met[in_chain(value[met], value[met + far], key[met] >> 29, max_bits)]
            a.append(fp[met])
            b.append(fp[met + far])
            if far % 256 == 0:
                a, b = ([x] for x in local_stars(np.concatenate(a), np.concatenate(b)))
            far += 1
        if a and sum(map(len, a)):
            yield arrow(_LINKS, *local_stars(np.concatenate(a), np.concatenate(b)))

    return run


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): links that connect every two of the distinct fingerprints ``fp`` within ``max_bits`` bits."""
    keyed = distinct.select("fp", F.explode(_keys(max_bits)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
    blocks = F.ceil(F.col("count") / F.lit(GROUP_ROWS)).cast("int")
    rows = keyed.join(large, "key", "left").select("key", "fp", F.coalesce(blocks, F.lit(1)).alias("blocks"))
    dealt = rows.select("key", "fp", F.explode(cells(F.xxhash64("fp"), F.col("blocks"))).alias("c")).select("key", "c.cell", "c.side", "fp")
    return dealt.repartition("key", "cell").sortWithinPartitions("key", "cell", "fp").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Takes ``doc_id`` and ``text`` and returns (doc_id, fingerprint,
    component_id): the component is the smallest doc_id reachable over links
    of at most ``max_bits`` differing bits. Null and empty texts have
    fingerprint 0 and link like any other; repeated rows give repeated
    results; an empty table gives none; other columns are ignored.

    Documents of equal fingerprint are one node with its smallest doc_id, so
    copies are never paired. A group of near copies under one key is compared
    in blocks by many tasks, and each task returns at most one link for every
    fingerprint it saw.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    nodes = checkpointed(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")))
    links = linked_fingerprints(nodes, max_bits)
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("fp").alias(end), F.col("first_id").alias(f"{end}_id")), end)
    groups = components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    named = checkpointed(
        nodes.join(groups, nodes.first_id == groups.node, "left").select(
            F.col("fp").alias("fingerprint"), F.coalesce("component", "first_id").alias("component_id")
        )
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark, base_dir: str) -> DataFrame:
    """(doc_id, fingerprint as 16 hexadecimal digits, component_id) of all documents."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
