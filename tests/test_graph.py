"""Graph jobs against brute-force answers computed in plain Python."""

import collections

import numpy as np

from cadence.plans import graph


def _components(adj):
    seen, out = set(), {}
    for s in sorted(adj):
        if s in seen:
            continue
        stack, members = [s], []
        seen.add(s)
        while stack:
            u = stack.pop()
            members.append(u)
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_infer_missing_genres_hand_built(spark, tmp_path):
    from tests.conftest import at, track, write_tables

    # Made-up catalog: x has no genre and works with y (rock, pop) and z (pop).
    tracks = [
        track("t1", "S1", "['X', 'Y']", "['x', 'y']"),
        track("t2", "S2", "['X', 'Z']", "['x', 'z']"),
        track("t3", "S3", "['X', 'Z']", "['x', 'z']"),
    ]
    artists = [
        {"id": "x", "genres": "[]", "name": "X", "exported_at": at(1)},
        {"id": "y", "genres": "['rock', 'pop']", "name": "Y", "exported_at": at(1)},
        {"id": "z", "genres": "['pop']", "name": "Z", "exported_at": at(1)},
    ]
    base = write_tables(spark, tmp_path, raw_tracks=tracks, raw_artists=artists)
    assert [tuple(r) for r in graph.infer_missing_genres(spark, base).collect()] == [("x", "pop", 2)]


def test_communities_split_two_dense_groups(spark, tmp_path):
    from tests.conftest import track, write_tables

    # Made-up catalog: a, b, c record together often, as do x, y, z; c and x
    # share a single track.
    rows = []
    for i in range(3):
        rows.append(track(f"g{i}", f"G{i}", "['A', 'B', 'C']", "['a', 'b', 'c']"))
        rows.append(track(f"h{i}", f"H{i}", "['X', 'Y', 'Z']", "['x', 'y', 'z']"))
    rows.append(track("bridge", "Bridge", "['C', 'X']", "['c', 'x']"))
    base = write_tables(spark, tmp_path, raw_tracks=rows)
    comm = {r[0]: r[1] for r in graph.collab_communities(spark, base).collect()}
    assert comm["a"] == comm["b"] == comm["c"]
    assert comm["x"] == comm["y"] == comm["z"]
    assert comm["a"] != comm["x"]
    comps = {r[0]: (r[1], r[2]) for r in graph.collab_components(spark, base).collect()}
    assert set(comps.values()) == {("a", 6)}


def test_pagerank_spreads_the_edges_of_a_hub(spark, monkeypatch):
    """Made-up star with a ring around it: one node has half of all edges."""
    from pyspark.sql import functions as F

    from cadence.operators import graph as g

    n = 300
    pairs = [("hub", f"n{i:03}", 1 + i % 3) for i in range(n)] + [(f"n{i:03}", f"n{i + 1:03}", 2) for i in range(n - 1)]
    edges = g.undirected(spark.createDataFrame(pairs, "artist string, artist2 string, num_collabs long")).persist()
    whole = {r.node: r.rank for r in g.pagerank(edges).collect()}
    monkeypatch.setattr(g, "HUB_EDGES", 20)
    spread = {r.node: r.rank for r in g.pagerank(edges).collect()}
    assert set(whole) == set(spread) and max(abs(whole[k] - spread[k]) / whole[k] for k in whole) < 1e-6
    totals = edges.groupBy("src").agg(F.sum("w").alias("total_w"), F.ceil(F.count(F.lit(1)) / 20).alias("mirrors"))
    flow, on = g.spread_edges(edges, totals, 16, True)
    assert flow.groupBy(*on).count().agg(F.max("count")).first()[0] < 45
    assert flow.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < n
    edges.unpersist()


def test_rounds_send_numbers_in_the_order_of_the_ids(spark):
    from cadence.operators import graph as g

    rows = [("b", "a", 1.0), ("a", "b", 1.0), ("é", "b", 2.0), ("b", "é", 2.0)]
    edges, names = g.numbered(spark.createDataFrame(rows, "src string, dst string, w double"))
    assert dict(edges.dtypes) == {"src": "bigint", "dst": "bigint", "w": "double"}
    node = {r.number: r.node for r in names.collect()}
    assert [node[n] for n in sorted(node)] == ["a", "b", "é"]
    assert sorted((node[r.src], node[r.dst], r.w) for r in edges.collect()) == sorted(rows)
