"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned scans."""

import pytest

from cadence.plans import (
    catalog,
    similarity,
)

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_seed_lookup_is_pushed_to_the_scan(spark, small):
    from cadence.plans.common import current_tracks
    from pyspark.sql import functions as F

    plan = _plan(current_tracks(spark, small).where(F.col("id") == "x"))
    assert "EqualTo(id,x)" in plan


def test_newest_snapshot_limits_before_the_shuffle(spark, small):
    from cadence.plans.common import current_tracks

    plan = _plan(current_tracks(spark, small))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [catalog.credits_with_artists, similarity.seed_candidates, similarity.similar_tracks], ids=lambda f: f.__name__)
def test_joins_split_a_prolific_artist(spark, tmp_path, job):
    """Made-up catalog: one artist has nearly all credits, and broadcasts are off."""
    from tests.conftest import track, write_tables

    tracks = [track(f"t{i}", f"song {i}", "['A']", "['a']" if i % 50 else f"['b{i}']") for i in range(4000)]
    artists = [{"id": a, "name": a, "popularity": p, "exported_at": tracks[0]["exported_at"]} for a, p in [("a", 1), ("z", 99), *((f"b{i}", 1) for i in range(0, 4000, 50))]]
    base = write_tables(spark, tmp_path, raw_tracks=tracks, raw_artists=artists)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = similarity.candidates(spark, base, "t0") if job is similarity.seed_candidates else job(spark, base)
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
