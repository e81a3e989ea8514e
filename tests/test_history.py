"""Track history: the same versions whatever the batches, with late snapshots put in place."""

import random

from cadence.plans import history
from tests.conftest import at, track, write_tables


def _versions(df):
    return sorted((r.id, r.version, r.popularity, r.valid_from.day, r.valid_to and r.valid_to.day) for r in df.collect())


def test_late_snapshots_split_and_move_versions(spark, tmp_path):
    # Made-up snapshots of two tracks: (day, popularity), in order of arrival.
    batches = [[("a", 3, 10), ("a", 9, 10), ("b", 4, None)], [("a", 6, 20)], [("a", 1, 10), ("b", 5, None)], [("a", 7, 20), ("a", 3, 10)]]
    stored = str(tmp_path / "history")
    for i, batch in enumerate(batches):
        rows = [track(t, "Song", "['A']", "['a']", exported=day, popularity=p) for t, day, p in batch]
        found = history.track_history(spark, write_tables(spark, tmp_path / str(i), raw_tracks=rows), stored)
        if i == 0:
            assert _versions(found) == [("a", 1, 10, 3, None), ("b", 1, None, 4, None)]
    want = [("a", 1, 10, 1, 6), ("a", 2, 20, 6, 9), ("a", 3, 10, 9, None), ("b", 1, None, 4, None)]
    assert _versions(found) == want
    assert "seen" not in found.columns
    rows = [track(t, "Song", "['A']", "['a']", exported=day, popularity=p) for b in batches for t, day, p in b]
    random.Random(1).shuffle(rows)
    assert _versions(history.track_history(spark, write_tables(spark, tmp_path / "all", raw_tracks=rows))) == want
