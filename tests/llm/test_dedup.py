"""Deduplication operators against brute force, odd rows included."""

import numpy as np
import xxhash

from cadence.llm import common, embedding_dedup, line_dedup, simhash, substring_dedup
from tests.llm.conftest import frame, prose


def groups(ids, linked):
    """Smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 299), (300, 299)]
    got = {r.node: r.component for r in common.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)} | {299: 299, 300: 299}
    assert common.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_word_hashes_follow_words():
    data = b"one two\n one\x0b\xc3\xa9 two"
    starts, ends, h = common.words_of(np.frombuffer(data, dtype=np.uint8))
    assert [data[a:b] for a, b in zip(starts, ends)] == data.split()
    assert h[0] == h[2] and h[1] == h[4] and len(set(h.tolist())) == 3


def test_simhash_groups(spark, odd_texts):
    texts = odd_texts + [prose(50, 400) + f" tail{i}" for i in range(12)]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}

    def naive(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: naive(t) for i, t in enumerate(texts)}
    assert {i: g[0] for i, g in got.items()} == prints
    assert {i: g[1] for i, g in got.items()} == groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_simhash_links_in_divided_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 4)
    r = np.random.default_rng(3)
    base = [int(x) for x in r.integers(0, 2**62, 3)]
    prints = sorted({b ^ sum(1 << int(k) for k in r.choice(62, n, replace=False)) for b in base for n in (0, 1, 2, 3) for _ in range(12)})
    found = common.components(simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long")))
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = {x.node: x.component for x in found.collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_repeated_passages(spark, odd_texts):
    passage = prose(77, 55)
    texts = odd_texts + [f"{prose(80 + i, 30)} {passage} {prose(90 + i, 25)}" for i in range(5)] + ["b b b " * 9]
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(frame(spark, texts)).collect()}
    seen = set()
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        covered = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            covered |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(covered))
        assert got[i].kept.encode() == b" ".join(w for k, w in enumerate(words) if k not in covered)
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_windows_of_a_frequent_phrase_are_dealt_out(spark, monkeypatch):
    """Made-up texts that share one phrase in many contexts, and some whole passages."""
    monkeypatch.setattr(substring_dedup, "BUCKET_ROWS", 40)
    # Of many phrases, the one of the lowest hash is the minimiser wherever it stands.
    phrase = min((" ".join(f"{c}{i}" for c in "pqrstu") for i in range(20_000)), key=_minimiser)
    texts = [f"{prose(1000 + i % 150, 20)} {phrase}{'  ' if i % 2 else ' '}{prose(2000 + i % 170, 20)}" for i in range(300)]
    rows = frame(spark, texts).select("doc_id", "text")
    assert _minimiser(phrase) in substring_dedup.frequent_minimisers(rows).view("uint64").tolist()
    frequent = spark.sparkContext.broadcast(substring_dedup.frequent_minimisers(rows))
    dealt = rows.mapInArrow(substring_dedup._digests(frequent), "bucket long, said long, doc_id long, start int, windows int")
    assert dealt.groupBy("bucket").count().agg({"count": "max"}).first()[0] < 40
    seen, want = set(), {}
    for i, t in enumerate(texts):
        words, covered = t.split(), set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            covered |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        want[i] = len(covered)
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(rows).collect()} == want
    assert any(want.values())


def _minimiser(phrase):
    # The words after it only fill the window; all its groups but the first hold some of them.
    return int(substring_dedup.Runs([f"{phrase} {' '.join('z' * 14)}".encode()]).groups[0])


def test_few_words_travel_for_comparison(spark):
    """Copies are settled by digests; only runs around an edit are compared word by word."""
    copy = prose(300, 400)
    edited = copy.split()
    edited[200] = "edited"
    rows = frame(spark, [copy] * 40 + [" ".join(edited)] + [prose(400 + i, 300) for i in range(40)]).select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(np.zeros(0, dtype=np.int64))
    runs = rows.mapInArrow(substring_dedup._digests(frequent), "bucket long, said long, doc_id long, start int, windows int")
    sorted_out = runs.repartition("bucket").sortWithinPartitions("bucket", "said", "doc_id", "start").mapInArrow(
        substring_dedup._sort_out, "doc_id long, start int, windows int, bucket long"
    )
    assert sorted_out.where("bucket is not null").count() < 30
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(rows).where("n_removed > 0").collect()} == {i: 400 for i in range(1, 40)} | {40: 399}


def test_rows_that_share_an_id_count_as_one_document(spark):
    one, other = prose(500, 60), prose(501, 25)
    docs = spark.createDataFrame([(1, one), (1, one), (1, None), (2, one), (2, other), (3, other)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == [(1, 0, 0), (1, 60, 0), (1, 60, 0), (2, 25, 25), (2, 60, 60), (3, 25, 25)]


def test_similar_lines(spark, odd_texts, monkeypatch):
    line = prose(5, 60).replace("\n", "").split()
    near = [" ".join(line[:k] + ["new"] * (k % 3) + line[k + k % 5 :]) for k in range(1, 40, 3)]
    texts = odd_texts + ["\n".join(near), " ".join(line), "short one\n\nshort one\na b c d e\na b c d"]
    want, before = set(), []
    for i, t in enumerate(texts):
        for k, said in enumerate((t or "").split("\n")):
            words = set(said.encode().split())
            if words and any(5 * len(words & b) >= 4 * len(words | b) for b in before):
                want.add((i, k))
            before.append(words)
    docs = frame(spark, texts)
    assert {tuple(r) for r in line_dedup.later_matches(docs).collect()} == want
    monkeypatch.setattr(line_dedup, "GROUP_ROWS", 3)
    monkeypatch.setattr(line_dedup, "PROPOSED", 1)
    monkeypatch.setattr(line_dedup, "DOUBTFUL", 1)
    cleaned = line_dedup.remove_similar_lines(docs)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        t = texts[r.doc_id]
        assert r.text == (None if t is None else "\n".join(s for k, s in enumerate(t.split("\n")) if (r.doc_id, k) not in want))
    assert line_dedup.later_matches(frame(spark, [])).count() == 0


def test_rows_without_an_id_stay_as_they_are(spark):
    text = prose(6, 50).replace("\n", "")
    docs = spark.createDataFrame([(1, text), (None, text), (None, text), (None, None), (2, text)], "doc_id long, text string")
    cut = substring_dedup.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in cut) == [(0, 0, 0), (0, 50, 0), (0, 50, 0), (1, 50, 0), (2, 50, 50)]
    lines = [(r.doc_id, r.text) for r in line_dedup.remove_similar_lines(docs).collect()]
    assert sorted(lines, key=str) == sorted([(1, text), (None, text), (None, text), (None, None), (2, "")], key=str)


def test_embedding_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD", 60)
    r = np.random.default_rng(5)
    centre = r.normal(size=(30, 16))
    vectors = [(c + r.normal(size=16) * s).tolist() for c in centre for s in (0, 0.05, 0.1, 0.15, 0.3, 1)] + [centre[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v, None if i % 17 == 0 else i % 2) for i, v in enumerate(vectors + odd)]
    got = {x.vec_id: x for x in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors]

    def linked(a, b):
        return a != b and max(a, b) < len(vectors) and rows[a][2] is not None and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98

    ids = range(len(rows))
    assert {i: got[i].n_links for i in ids} == {i: sum(linked(i, j) for j in ids) for i in ids}
    assert {i: got[i].component_id for i in ids} == groups(ids, linked)
