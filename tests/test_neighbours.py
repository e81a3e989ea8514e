"""Nearest neighbours in groups: equal to brute force, with bounded work for outliers and common groups."""

import random

from pyspark.sql import functions as F

from cadence.operators import neighbours
from cadence.plans import similarity
from tests.conftest import track, write_tables


def brute_force(queries, points, k, decimals=None):
    found = {}
    for query, group, at in queries:
        far = [(sum((a - b) ** 2 for a, b in zip(at, there)) ** 0.5, i) for g, i, there in points if g == group]
        if far:
            found[query] = sorted((d if decimals is None else round(d, decimals), i) for d, i in far)[:k]
    return found


def search(spark, queries, points, k, dims, decimals=None):
    q = spark.createDataFrame(queries, "query long, group string, at array<double>")
    p = spark.createDataFrame(points, "group string, id string, at array<double>")
    rows = neighbours.nearest(q, p, k, dims, decimals).collect()
    return {r.query: [(n.distance, n.id) for n in r.near] for r in rows}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 25)
    monkeypatch.setattr(neighbours, "FIRST_POINTS", 30)
    r = random.Random(1)
    # Values on a coarse grid tie and coincide often; one group is common, one has a single point.
    points = [("a" if i % 10 else "b", f"p{i:03}", [r.choice([0.0, 0.25, 0.5, r.random()]) for _ in range(3)]) for i in range(600)]
    points += [("a", f"same{i:03}", [0.5, 0.5, 0.5]) for i in range(90)] + [("c", "lone", [1.0, 2.0, 3.0])]
    queries = [(i, g, at) for i, (g, _, at) in enumerate(points[::7])] + [(900, "a", [50.0, -3.0, 0.5]), (901, "none", [0.0] * 3), (902, "c", [0.0] * 3)]
    for decimals in (None, 9):
        got, want = search(spark, queries, points, 6, 3, decimals), brute_force(queries, points, 6, decimals)
        assert {q: [i for _, i in n] for q, n in got.items()} == {q: [i for _, i in n] for q, n in want.items()}
        assert all(abs(a[0] - b[0]) < 1e-9 for q in want for a, b in zip(got[q], want[q]))
    monkeypatch.setattr(neighbours, "CELL_POINTS", 3)
    same = [("a", f"s{i}", [1.0]) for i in range(9)]
    assert search(spark, [(1, "a", [0.0])], same, 6, 1) == {1: [(1.0, f"s{i}") for i in range(6)]}
    assert search(spark, queries, [], 6, 3) == {} == search(spark, [], points, 6, 3)


def test_an_outlier_meets_few_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    monkeypatch.setattr(neighbours, "FIRST_POINTS", 60)
    r = random.Random(2)
    points = [("a", str(i), [r.random() for _ in range(7)]) for i in range(3000)] + [("a", f"far{i}", [9 + r.random()] * 7) for i in range(30)]
    p = spark.createDataFrame(points, "group string, id string, at array<double>")
    levels, leaves = neighbours.build_tree(p, 7)
    assert levels[-1].count() > 100 and leaves.count() == len(points)
    assert levels[-1].agg(F.max("points")).first()[0] <= 20
    outlier = spark.createDataFrame([(0, "a", [9.5] * 7)], "query long, group string, at array<double>")
    assert neighbours.near_cells(outlier, levels, leaves, 11, 7).count() <= 5


def test_the_first_reach_sorts_no_points(spark):
    r = random.Random(3)
    points = [("a", str(i), [r.random(), r.random()]) for i in range(700)] + [("b", "lone", [0.5, 0.5])]
    p = spark.createDataFrame(points, "group string, id string, at array<double>")
    queries = [(0, "a", [0.2, 0.4]), (1, "b", [0.0, 0.0]), (2, "a", [7.0, 7.0])]
    q = spark.createDataFrame(queries, "query long, group string, at array<double>")
    reach = neighbours._first_reach(q.withColumn("cell", F.xxhash64("group")), p.withColumn("cell", F.xxhash64("group")), 5, 2)
    assert "Window" not in reach._jdf.queryExecution().executedPlan().toString()
    near = brute_force(queries, points, 5)
    for row in reach.collect():
        assert near[row.query][-1][0] - 1e-9 <= row.reach <= near[row.query][-1][0] + 0.2


def test_related_artists_of_a_common_genre(spark, tmp_path, monkeypatch):
    """Made-up catalog in which nearly all artists share one genre and many sound the same."""
    monkeypatch.setattr(neighbours, "CELL_POINTS", 25)
    monkeypatch.setattr(neighbours, "FIRST_POINTS", 30)
    r = random.Random(3)
    sound = {f"a{i:03}": [0.5] * 4 if i % 4 == 0 else [round(r.random(), 2) for _ in range(4)] for i in range(240)}
    genres = {a: ["pop"] * (i % 20 != 0) + ["folk"] * (i % 15 == 0) for i, a in enumerate(sound)}
    tracks = [track(f"t{a}", a, f"['{a}']", f"['{a}']", **dict(zip(similarity.SOUND, s))) for a, s in sound.items()]
    artists = [{"id": a, "name": a, "genres": str(g), "exported_at": tracks[0]["exported_at"]} for a, g in genres.items()]
    base = write_tables(spark, tmp_path, raw_tracks=tracks, raw_artists=artists)
    got = {}
    for x in similarity.related_artists(spark, base).orderBy("artist_id", "rank").collect():
        got.setdefault(x.artist_id, []).append(x.related_id)
    for a, at in sound.items():
        near = [(round(sum((p - q) ** 2 for p, q in zip(at, sound[b])) ** 0.5, 9), b) for b in sound if b != a and set(genres[a]) & set(genres[b])]
        assert got.get(a, []) == [b for _, b in sorted(near)[:10]]
