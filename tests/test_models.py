"""Model jobs: fixed-point clusters, exact least squares, likelihood equations, held-out accuracy."""

import numpy as np

from cadence.plans import models
from cadence.plans.common import current_tracks
from cadence.schemas import FEATURES


def test_clusters_are_a_fixed_point(spark, small):
    cl = models.sound_clusters(spark, small).toPandas()
    pts = current_tracks(spark, small).select("id", *FEATURES).toPandas().dropna()
    df = pts.merge(cl, on="id")
    assert len(df) == len(pts) == len(cl)
    x, c = df[list(FEATURES)].to_numpy(), df.cluster.to_numpy()
    assert sorted(set(c)) == list(range(8))
    centers = np.array([x[c == i].mean(0) for i in range(8)])
    d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), c] - d.min(1)).max() <= 1e-6


def test_regression_is_least_squares(spark, small):
    fit = models.popularity_regression(spark, small).toPandas()
    rows = models._training_rows(spark, small).toPandas().merge(fit, on="id")
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in models.POPULARITY_INPUTS])
    y = rows.popularity.astype(float).to_numpy()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.abs(x @ beta - rows.predicted_popularity).max() < 1e-6
    assert abs((y - rows.predicted_popularity).sum()) < 1e-6


def test_classifier_solves_score_equations(spark, small):
    probs = models.popularity_classifier(spark, small).toPandas()
    rows = models._training_rows(spark, small).toPandas().merge(probs, on="id")
    assert abs(rows.probability.sum() - (rows.popularity >= 50).sum()) < 1e-6
    assert rows.probability.between(0, 1).all()


def test_genre_classifier_separable_held_out(spark, tmp_path):
    from tests.conftest import at, track, write_tables

    # Made-up catalog: "calm" artists make quiet, acoustic tracks and "loud"
    # artists energetic ones; two artists of each kind are listed without a
    # genre and must be recognised from their tracks.
    rng = np.random.default_rng(3)
    tracks, artists = [], []
    for kind, base in (("calm", 0.15), ("loud", 0.85)):
        for a in range(8):
            aid = f"{kind}{a}"
            genres = "[]" if a < 2 else f"['{kind}']"
            artists.append({"id": aid, "genres": genres, "name": aid, "exported_at": at(1)})
            for t in range(3):
                vals = {f: float(np.clip(base + rng.normal(0, 0.05), 0, 1)) for f in FEATURES}
                tracks.append(track(f"{aid}-{t}", f"s{aid}{t}", f"['{aid}']", f"['{aid}']", **vals))
    base = write_tables(spark, tmp_path, raw_tracks=tracks, raw_artists=artists)
    pred = {r["artist_id"]: r["genre"] for r in models.genre_classifier(spark, base).collect()}
    assert pred == {"calm0": "calm", "calm1": "calm", "loud0": "loud", "loud1": "loud"}
