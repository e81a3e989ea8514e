"""Randomised round trips: list text, bag text and delimited fields (seeded, one Spark job each)."""

import random
from cadence.functions.lists import parse_bag, parse_list_text, render_bag

# Characters that stress the formats: quotes, escapes, separators, brackets,
# spaces, and some non-Latin and wrongly decoded text.
POOL = list("ab'\"\\,[]() _;{}xyz") + ["ñ", "Ã", "河", "Ж", "\t"]


def _strings(rng, n, max_len=6):
    return ["".join(rng.choice(POOL) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def _list_text(elements):
    out = []
    for e in elements:
        q = '"' if "'" in e and '"' not in e else "'"
        body = e.replace("\\", "\\\\").replace(q, "\\" + q)
        out.append(q + body + q)
    return "[" + ", ".join(out) + "]"


def test_list_text_round_trip(spark):
    rng = random.Random(7)
    cases = [_strings(rng, rng.randint(0, 4)) for _ in range(400)]
    df = spark.createDataFrame([(i, _list_text(c)) for i, c in enumerate(cases)], "i int, t string")
    got = dict(df.select("i", parse_list_text("t")).collect())
    assert all(got[i] == c for i, c in enumerate(cases))


def test_bag_round_trip(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(400):
        elems = [e for e in _strings(rng, rng.randint(0, 4)) if e and "),(" not in e]
        cases.append(elems)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, a array<string>")
    got = dict(df.select("i", parse_bag(render_bag("a"))).collect())
    assert all(got[i] == c for i, c in enumerate(cases))
