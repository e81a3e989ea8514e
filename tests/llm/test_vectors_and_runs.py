"""Whitening, periodic runs and personal data against plain versions."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import periodic_runs, personal_data, whitening
from tests.llm.conftest import frame, prose


def plain_runs(words):
    """(start, length, period) of every run, by trying each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((a, b - a, q) for (a, b), q in found.items())


def looping(r):
    """Made-up words with loops of many periods in them."""
    words = []
    while r.random() < 0.9 and len(words) < 500:
        part = r.choices("abcdefghijklmnopqrstuvwxyz"[: r.randint(1, 26)], k=r.randint(1, r.choice([4, 12, 40, 90])))
        words += [part[i % len(part)] for i in range(int(len(part) * r.uniform(0.5, 7)))]
    return words


def test_runs_equal_those_of_trying_each_period():
    r, total = random.Random(3), 0
    for _ in range(60):
        texts = [looping(r) for _ in range(r.randint(1, 6))]
        _, ids, sizes = periodic_runs.word_ids(pa.array([r.choice(["", " ", "\n"]) + "  ".join(t) for t in texts]))
        want = [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t)]
        assert periodic_runs.runs_of(ids, sizes) == want
        total += len(want)
    assert total > 300


def test_run_report(spark, odd_texts):
    r = random.Random(4)
    texts = odd_texts + [" ".join(looping(r)) for _ in range(20)] + ["a b " * 3, "a b " * 4, "a " * 5, "a " * 6, "é x y\x0b" * 9]
    got = {x.doc_id: tuple(x)[1:] for x in periodic_runs.run_report(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words) if len(words) < 5000 else []
        top = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        assert got[i] == (len(runs), *want, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept))), t
    assert periodic_runs.run_report(frame(spark, [])).count() == 0


# The personal data below is made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def confirmed(kind, match):
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return 13 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def plain_spans(text):
    return [(i, m.start(), m.end()) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if confirmed(k, m[0])]


def test_personal_data_keeps_the_plain_matches():
    finder, r, total = personal_data.Finder(personal_data.KINDS, len(personal_data.BASE)), random.Random(5), 0
    for _ in range(20_000):
        text = "".join(r.choices(r.choice(["a@.-_é ", "01234.", "0123456789 -", "+0123(). -", "a1@.+- ()_\n9é"]), k=r.randint(0, 60)))
        want = plain_spans(text)
        assert [s[:3] for s in finder.spans(text) if s[0] < 4] == want, text
        total += len(want)
    assert total > 500


@pytest.mark.parametrize(
    "text, found",
    [
        ("pay to DE89 3704 0044 0532 0130 00 BIC COBADEFF", ["iban:7:34"]),
        ("GB82WEST12345698765432", ["iban:0:22"]),
        ("GB83WEST12345698765432", []),  # wrong check digits
        ("my SSN is 123-45-6789", ["social:10:21"]),
        ("part 123-45-6789", []),  # nothing around it speaks for it
        ("SSN 666-45-6789", []),
        ("é ann@mail.example.org", ["email:2:22"]),  # kept although the word example is close
        ("card 4111 1111 1111 1111, card 4111 1111 1111 1112", ["card:5:24"]),
    ],
)
def test_personal_data_checks_and_context(text, found):
    names = [k.name for k in personal_data.KINDS]
    spans = personal_data.Finder(personal_data.KINDS, len(personal_data.BASE)).spans(text)
    assert [f"{names[k]}:{a}:{b}" for k, a, b, _ in spans] == found


def test_context_changes_the_score():
    finder = personal_data.Finder(personal_data.KINDS, len(personal_data.BASE))
    plain, near, unlike = (finder.spans(f"{w} 10.20.30.40")[0][3] for w in ("the", "server", "version"))
    assert unlike < plain < near


def test_personal_data_report(spark, odd_texts, tmp_path):
    texts = odd_texts + ["mail a@b.cd or c@d.ef, call +1 (555) 010-0199 from 10.0.0.1", "IBAN GB82 WEST 1234 5698 7654 32"]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for x in personal_data.personal_data_report(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[x.doc_id] or "")
        base = ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for k, a, b in spans)
        assert [x.n_email, x.n_ip, x.n_card, x.n_phone] == [sum(k == i for k, _, _ in spans) for i in range(4)]
        assert x.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert x.spans == (base if x.doc_id < len(texts) - 1 else "iban:5:32")
    assert personal_data.find(frame(spark, [])).count() == 0


def test_whitened_components_equal_a_plain_eigensystem(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 8)
    r = np.random.default_rng(6)
    vectors = (r.normal(size=(90, 12)) @ r.normal(size=(12, 12)) * 0.1).tolist()
    vectors += vectors[:3]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("-inf")] * 12, [1.0] * 5]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string, n int").repartition(5)
    got = {(x.vec_id, x.component): x for x in whitening.whitened_components(frame).collect()}

    x = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions[:, :8] / np.sqrt(values[:8])
    assert set(got) == {(i, c) for i in range(n) for c in range(1, 9)}
    white = np.array([[got[i, c].whitened for c in range(1, 9)] for i in range(n)])
    assert np.allclose(white * np.sign(white[0] * want[0]), want, atol=1e-9)
    for i in range(n):
        assert got[i, 3].n == n and got[i, 3].deviation == ((n * x[i] - total) ** 2).sum()
        assert abs(got[i, 3].explained - values[2] / values.sum()) < 1e-12 and got[i, 3].identity_error < 1e-9


def test_whitening_of_few_vectors(spark):
    def rows(vectors):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")

    assert whitening.whitened_components(rows([])).count() == 0
    one = whitening.whitened_components(rows([[1.0, 2.0]])).collect()
    assert [(x.component, x.deviation, x.whitened) for x in one] == [(1, 0, None), (2, 0, None)]
    two = whitening.whitened_components(rows([[0.0, 3e38], [1.0, 3e38]])).orderBy("vec_id", "component").collect()
    assert [x.whitened and abs(round(x.whitened, 9)) for x in two] == [1, None, 1, None]
