"""Collaboration jobs against their SQL, plus the laws that tie them together."""

import pytest
from tests.conftest import assert_matches_sql


def _hand_catalog(spark, tmp_path):
    # Made-up tracks: a trio, a repeated duet, a solo, two unrelated tracks
    # sharing a title, one artist releasing a title twice, and a track without
    # credits.
    from tests.conftest import at, track, write_tables

    def lst(*xs):
        return "[" + ", ".join(f"'{x}'" for x in xs) + "]"

    rows = [
        track("t1", "Trio", lst("A", "B", "C"), lst("a", "b", "c")),
        track("t2", "Duet", lst("A", "B"), lst("a", "b")),
        track("t3", "Alone", lst("A"), lst("a")),
        track("t4", "Intro", lst("C"), lst("c")),
        track("t5", "Intro", lst("D"), lst("d")),
        track("t6", "Again", lst("E"), lst("e")),
        track("t7", "Again", lst("E"), lst("e")),
        track("t8", "Empty", "[]", "[]"),
        # an older snapshot of t2 with another line-up never counts
        track("t2", "Duet", lst("A", "Z"), lst("a", "z"), exported=1, popularity=1)
        | {"exported_at": at(1).replace(year=2025)},
    ]
    return write_tables(spark, tmp_path, raw_tracks=rows)


def test_unknown_seed_gives_no_rows(spark, small):
    from cadence.plans import similarity

    assert similarity.similar_tracks(spark, small, seed_id="no such track").count() == 0
    assert similarity.candidates(spark, small, "no such track").count() == 0


@pytest.mark.parametrize("side,explicit", [("above", None), ("below", 1), ("above", 0)])
def test_candidate_parameters_match_sql(spark, small, side, explicit):
    from cadence.plans import similarity

    sql = similarity.seed_candidates_sql()
    if side == "above":
        sql = sql.replace("WHERE popularity < (SELECT avg(popularity)", "WHERE popularity > (SELECT avg(popularity)")
    if explicit is not None:
        sql = sql.replace("FROM current_tracks),\ns AS", f"FROM current_tracks WHERE explicit = {explicit}),\ns AS")
    assert sql != similarity.seed_candidates_sql()
    seed = spark.read.parquet(f"{small}/raw_tracks.parquet").agg({"id": "min"}).first()[0]
    df = similarity.candidates(spark, small, seed, side, explicit)
    assert_matches_sql(df, sql, small)


def test_pairs_are_counted_without_being_shuffled(spark, monkeypatch):
    """Titles of many artists, some credited twice, in cells of few artists and few pairs at once."""
    from collections import Counter
    from itertools import combinations

    from cadence.operators import collaboration as op

    monkeypatch.setattr(op, "PAIRS_AT_ONCE", 7)
    rows = [(f"t{i % 5}", f"a{i * i % 37:02}") for i in range(150)] + [("alone", "a01"), ("solo", "nobody else")]
    credits = spark.createDataFrame(rows, "name string, artist string")
    want = Counter()
    for title in {t for t, _ in rows}:
        want.update(tuple(sorted(p)) for p in combinations([a for t, a in rows if t == title], 2) if p[0] != p[1])
    pairs = op.title_pair_counts(credits, chunk=3)
    assert sorted(map(tuple, pairs.collect())) == sorted((*pair, n) for pair, n in want.items())
    partners = op.title_partner_counts(credits, chunk=3)
    assert dict(map(tuple, partners.collect())) == Counter(a for pair in want for a in pair)
    for found in (pairs, partners):
        assert "artist2" not in "".join(x for x in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in x)


def test_lists_of_partners_are_sorted_in_place_of_pairs(spark, monkeypatch):
    """One title of many artists and some repeats: lists of one artist and count come from several blocks and rows."""
    from cadence.operators import collaboration as op

    monkeypatch.setattr(op, "PARTNERS_IN_ROW", 3)
    rows = [("t", f"a{i:02}") for i in range(40)] + [("t", f"a{i:02}") for i in range(0, 40, 7)] + [("u", "é"), ("u", "Z"), ("u", "a01")]
    credits = spark.createDataFrame(rows, "name string, artist string")
    pairs = op.title_pair_counts(credits, chunk=5, ordered=True)
    found = [tuple(r) for r in pairs.collect()]
    assert found == sorted(map(tuple, op.title_pair_counts(credits).collect()), key=lambda r: (-r[2], r[0], r[1]))
    assert len(found) == 40 * 39 // 2 + 3
    sort = next(x for x in pairs._jdf.queryExecution().executedPlan().toString().split("\n") if "rangepartitioning" in x)
    assert "artist2" not in sort and "partners" in sort
