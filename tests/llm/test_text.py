"""Scans, classifiers and the tokenizer against plain versions and known answers."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from cadence.llm import bpe, decontamination, language_id, licences, secrets, toxicity
from tests.llm.conftest import frame, prose

# Made-up credentials for the test.
KEYS = ["password=abc123", "x Token : 'ab.cd-ef' y", "secret: token:abcdefgh", "AKIA" + "A1" * 8 + " AKIAAA", "f" * 24 + " é " + "0" * 23, "api_key=" + "a" * 30]


def test_secret_spans_and_ledger(spark, odd_texts, tmp_path):
    texts = odd_texts + KEYS + ["日本 " + " ".join(KEYS), KEYS[0]]
    docs, ledger = frame(spark, texts), str(tmp_path / "ledger")
    secrets.scan(docs.where("doc_id % 2 = 0"), ledger, secrets.BASE_RULES)
    secrets.scan(docs, ledger, secrets.BASE_RULES)
    blobs = secrets.read_ledger(spark, ledger)
    assert blobs.count() == blobs.select("blob").distinct().count() == len({t or "" for t in texts})
    assign = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for r in secrets.findings(docs, ledger, secrets.BASE_RULES).collect():
        t = texts[r.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert [tuple(s) for s in r.findings] == sorted(want)
    secrets.scan(docs, ledger)  # new rules: every blob once more, for those alone
    assert secrets.read_ledger(spark, ledger).where("array_contains(rules, 'hex:1')").count() == blobs.count()


def test_secret_report_and_simultaneous_scans(spark, odd_texts, tmp_path):
    texts = odd_texts + KEYS + [" ".join(KEYS)]
    frame(spark, texts).withColumnRenamed("key", "findings").write.parquet(f"{tmp_path}/documents.parquet")
    docs, ledger = spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path / "ledger")
    secrets.scan(docs, ledger)
    once = {tuple(x) for x in secrets.findings(docs, ledger).select("doc_id", "findings").toPandas().astype(str).itertuples(index=False)}
    # What a scan enters that ran beside the first one.
    secrets.read_ledger(spark, ledger).write.parquet(f"{tmp_path}/copy")
    spark.read.parquet(f"{tmp_path}/copy").write.mode("append").parquet(ledger)
    assert {tuple(x) for x in secrets.findings(docs, ledger).select("doc_id", "findings").toPandas().astype(str).itertuples(index=False)} == once
    order = [r.kind for r in secrets.BASE_RULES]
    for x in secrets.secret_report(spark, str(tmp_path), ledger).collect():
        base = [s for s in x.spans.split(",") if s.split(":")[0] in order]
        assert [x.n_assign, x.n_access, x.n_hex] == [sum(s.startswith(k) for s in base) for k in order]
        assert x.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_secret_scan_runs_on_built_in_functions(spark, tmp_path):
    plan = secrets.findings(frame(spark, KEYS), str(tmp_path))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_licence_notices(spark, odd_texts):
    mit = licences.TEMPLATES[4][1]
    texts = odd_texts + [prose(4) + "\nReleased under the MIT License.\n" + prose(5), mit.replace(". ", ".\n").upper(), "licensed under nothing at all that is known here"]
    got = {(r.doc_id, r.licence) for r in licences.scan_licences(frame(spark, texts)).collect()}
    n = len(odd_texts)
    assert got == {(n, "MIT"), (n + 1, "MIT")}

    def pairs(t):
        w = re.findall(r"[^\W_]+", t.lower())
        return set(zip(w, w[1:]))

    # What the anchor words exclude could never match: drop words from a notice at random.
    r = random.Random(1)
    for _, notice in licences.TEMPLATES:
        anchors = licences.anchor_words(notice, 0.8)
        for _ in range(50):
            gone = set(r.sample(sorted(set(notice.lower().split())), r.randint(0, 5))) | anchors
            rest = " ".join(w for w in re.findall(r"[^\W_]+", notice.lower()) if w not in gone)
            a, b = pairs(notice), pairs(rest)
            assert 2 * len(a & b) < 0.8 * (len(a) + len(b))


def test_licence_notices_inside_longer_text(spark):
    # Known notices in made-up surroundings.
    mit = licences.TEMPLATES[4][1]
    for end in ("following conditions:", "portions of the Software."):
        mit = mit.replace(end, end + "\n\n")
    texts = [
        f"{prose(1, 90)}\n\n{mit}\n\n{prose(2, 90)}",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        f"{prose(3, 30)}. Released under the\nMIT License. {prose(4, 30)}",
        f"{prose(5, 30)} {licences.TEMPLATES[1][1]} {prose(6, 30)} Licensed under CC BY-SA 4.0. {prose(7, 9)}",
        "Released under the MIT License.",
        "a license is a document that says what is permitted under the law " + prose(8, 30),
    ]
    found = licences.scan_licences(frame(spark, texts))
    assert sorted((r.doc_id, r.licence) for r in found.collect()) == [(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (3, "CC-BY-SA-4.0"), (4, "MIT")]


def test_licences_of_similar_wording_are_told_apart(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "GPL-2.0-or-later", "GPL-3.0-or-later", "Unlicense", "CC0-1.0", "EPL-2.0"]
    notices = [max((t for n, t in licences.TEMPLATES if n == name), key=len) for name in names]
    texts = notices + [f"{prose(i, 40)} {t} {prose(i + 50, 40)}" for i, t in enumerate(notices)]
    # A line and the paragraph around it can both match, so a notice may have two rows.
    found = licences.scan_licences(frame(spark, texts))
    assert {(r.doc_id, r.licence) for r in found.collect()} == set(enumerate(names * 2))


def test_benchmark_leaks(spark, odd_texts):
    items = [prose(200 + i, 35) for i in range(8)] + ["tiny", "", None]
    edited = items[3].replace(items[3].split()[4], "changed")
    texts = odd_texts + [f"{prose(7)} {items[0].upper()}! {prose(8)}", f"{prose(9)}\n{edited}", prose(10), items[5]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, texts), bench).collect()}
    n = len(odd_texts)
    assert got == {(n, 0), (n + 1, 3), (n + 3, 5)}
    assert decontamination.find_leaks(frame(spark, []), bench).count() == 0
    assert decontamination.find_leaks(frame(spark, texts), bench.where("false")).count() == 0


def test_short_items_belong_to_the_text_that_ends_with_them():
    for item in ("abcde fghij", "what is the capital of france", "name the longest river on earth and its source"):
        passages = decontamination.Passages([(7, item)])
        for texts in ([item, prose(1), prose(2)], [prose(1), f"{prose(3)} {item}", prose(2)], [prose(1), "", item + "?", "x"], [prose(1), prose(2), f"{item} {prose(4)}"]):
            want = {(i, 7) for i, t in enumerate(texts) if item in t}
            assert {(text, found) for text, found, _ in passages.find(texts)} == want


def test_excerpts_are_found_wherever_they_start():
    item = " ".join(prose(300, 70).split())
    passages, size = decontamination.Passages([(7, item)]), decontamination.EXCERPT
    assert size < 100
    # A space at an excerpt's edge is no character of it once the text is compared.
    starts = [a for a in range(len(item) - size + 1) if item[a] != " " != item[a + size - 1]]
    texts = [f"{prose(a, 9)} {item[a : a + size]} {prose(a + 900, 9)}" for a in starts]
    assert {text for text, _, _ in passages.find(texts)} == set(range(len(texts)))


def test_alignment_counts_edits():
    def code(t):
        return decontamination.plain([t])[0][:-1]

    assert decontamination.aligned(code("abcdefgh"), code("xxabcdefghxx"), 2) == 0
    assert decontamination.aligned(code("abcdefgh"), code("xxabcxefhxx"), 2) == 2
    assert decontamination.aligned(code("abcdefgh"), code("xxabxxefxxx"), 2) == -1


def test_alignment_equals_plain_edit_distance():
    def fewest(p, r):
        """Edits that turn some part of r into p."""
        row = [0] * (len(r) + 1)
        for i, x in enumerate(p, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(r, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return min(row)

    r = random.Random(8)
    for _ in range(3000):
        p = r.choices([1, 2, 3], k=r.randint(1, 14))
        region = r.choice([r.choices([1, 2, 3], k=r.randint(1, 20)), p[r.randint(0, 8) :] + r.choices([1, 2], k=3)])
        edits, want = r.randint(0, 5), fewest(p, region)
        assert decontamination.aligned(np.array(p), np.array(region), edits) == (want if want <= edits else -1), (p, region, edits)


def test_toxicity_learns_terms_and_misspellings(spark):
    # Invented insults in invented prose.
    bad = ["blorgish", "snarfle", "wuzzle"]
    texts = [prose(i, 60) + (f" {bad[i % 3]} " + prose(i + 5000, 20) if i % 5 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn(frame(spark, texts), labels)
    assert set(bad) <= set(model.words)
    plain, typo, quoted = (model.score(prose(9000, 50) + t) for t in (" blorgish", " blorgsh", ' "blorgish"'))
    assert plain >= typo > 0.3 > model.score(prose(9000, 50)) and quoted < plain
    rows = {r.doc_id: r.score for r in toxicity.score(frame(spark, [None, "", "snarfle"]), model).collect()}
    assert rows[0] == rows[1] < 0.3 < rows[2]
    assert toxicity.reject(frame(spark, [None, "", "snarfle"]), model).count() == 2
    assert toxicity.learn(frame(spark, []), labels.where("false")).score("snarfle") < 0.3


def test_misspelt_words_of_a_stem_are_found(spark):
    # Invented insults with endings, in invented prose.
    bad = ["blorgs", "blorgish", "blorgers"]
    texts = [prose(i, 60) + (f" {bad[i // 5 % 3]} " + prose(i + 5000, 20) if i % 5 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn(frame(spark, texts), labels)
    assert model.stems and all(len(model.hits(w)) == 1 for w in bad)
    term = model.hits("blorgish")[0][1]
    assert term.endswith("*")
    for word in ("blrogs", "bolrgish", "vlorgish", "lorgish", "lborgish", "xblorgers"):
        assert [(h[1], h[3]) for h in model.hits(word)] == [(term, 1)], word
        assert model.score(prose(9000, 50) + " " + word) > 0.3
    innocent = toxicity.Model(model.words, model.stems, frozenset(["vlorgish"]))
    assert not innocent.hits("vlorgish") and innocent.hits("lorgish")


def test_fuzzy_trie_counts_edits_of_the_first_letter():
    trie = toxicity.FuzzyTrie({"snarfle": 3.0, "wuzz": 3.0}, {})
    assert {w: (trie.match(w) or (0, 0, None))[2] for w in ("snarfle", "znarfle", "narfle", "asnarfle", "znarfl", "fuzz", "")} == {
        "snarfle": 0, "znarfle": 1, "narfle": 1, "asnarfle": 1, "znarfl": None, "fuzz": None, "": None,
    }


def test_fuzzy_trie_matches_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    r = random.Random(2)
    terms = {"a" + "".join(r.choices("abc", k=r.randint(2, 9))): 1.0 for _ in range(40)}
    trie = toxicity.FuzzyTrie(terms, {})
    for _ in range(1500):
        word = "a" + "".join(r.choices("abc", k=r.randint(0, 10)))
        # The first letter is given, so edits concern what follows it.
        near = [distance(word[1:], t[1:]) for t in terms if distance(word[1:], t[1:]) <= toxicity.edits_allowed(t)]
        found = trie.match(word)
        assert (found[2] if found else None) == min(near, default=None)


def test_languages(spark):
    words = {"xx": "lorem dolor amet sit ipsum".split(), "yy": "krzk wrzt brzy szcz prtk".split()}
    rows = [(i, " ".join(random.Random(i).choices(words[k], k=40)), k) for i, k in enumerate(["xx", "yy"] * 20)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in language_id.identify(frame(spark, [None, "", "12 !?", "dolor sit", "brzy krzk"]), profiles).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "xx", "yy"]
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_tokens_equal_the_library_and_decode(spark, odd_texts):
    import tiktoken

    path = bpe.tokenizer_file()
    r = random.Random(4)
    texts = odd_texts + ["a" * 700, "I'll don't  \n\n x", "\x00\x01", "ß" * 99] + ["".join(r.choices("abc é\n'9", k=r.randint(1, 90))) for _ in range(200)]
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(spark, path), special_tokens={})
    docs = frame(spark, texts)
    encoded = bpe.encode(docs, path)
    assert {x.doc_id: x.ids for x in encoded.collect()} == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {x.doc_id: bytes(x.data) for x in bpe.decode(encoded, path).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    for x in bpe.round_trip(docs, path).collect():
        assert x.decoded_sha256 == hashlib.sha256((texts[x.doc_id] or "").encode()).hexdigest()
