"""Streaming jobs resume after a stop and end where a batch job would."""

from cadence.plans import streams
from cadence.schemas import RAW_TRACKS
from tests.conftest import at, track


def _snap(id, artists, ids, exported, ingested_day, ingested_hour=0):
    row = track(id, f"song {id}", artists, ids, exported=exported)
    row["ingested_at"] = at(ingested_day, ingested_hour)
    return row


# Made-up arrivals in ingested_at order: t1 re-exported with a new line-up,
# then an older t1 snapshot arriving late; t2 delivered twice; t3 late by
# three days.
ARRIVALS = [
    [_snap("t1", "['A', 'B']", "['a', 'b']", 1, 1, 1), _snap("t2", "['B', 'C']", "['b', 'c']", 1, 1, 2)],
    [_snap("t2", "['B', 'C']", "['b', 'c']", 1, 1, 2), _snap("t1", "['A', 'C']", "['a', 'c']", 3, 3, 1)],
    [_snap("t3", "['C', 'D', 'D']", "['c', 'd', 'd']", 2, 5, 1)],
    [_snap("t1", "['A', 'D']", "['a', 'd']", 2, 6, 1)],
]


def _land(spark, folder, batches):
    for rows in batches:
        data = [tuple(r[f.name] for f in RAW_TRACKS.fields) for r in rows]
        spark.createDataFrame(data, RAW_TRACKS).coalesce(1).write.mode("append").parquet(
            f"{folder}/raw_tracks.parquet"
        )


def _all_rows(spark, folder):
    return spark.read.schema(RAW_TRACKS).parquet(f"{folder}/raw_tracks.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_without_new_files_changes_nothing(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _land(spark, src, ARRIVALS)
    first = _sorted(streams.stream_track_upsert(spark, src, work, max_files=1))
    again = _sorted(streams.stream_track_upsert(spark, src, work, max_files=1))
    assert first == again


def test_daily_counts_with_bounded_lateness(spark, tmp_path):
    src = str(tmp_path / "src")
    _land(spark, src, ARRIVALS)
    exact = _sorted(streams.stream_daily_export_counts(spark, src, str(tmp_path / "a"), max_files=1))
    bounded = _sorted(
        streams.stream_daily_export_counts(spark, src, str(tmp_path / "b"), max_files=1, max_lateness="30 days")
    )
    assert exact == bounded


def test_rows_far_out_of_arrival_order_are_kept(spark, tmp_path):
    src = str(tmp_path / "src")
    # Made-up arrivals: the second file's row was ingested four days before the first's.
    _land(spark, src, [[_snap("t1", "['A']", "['a']", 1, 6)], [_snap("t2", "['B']", "['b']", 1, 2)], [_snap("t3", "['B']", "['b']", 1, 3)]])
    landed = streams.stream_track_ingest(spark, src, str(tmp_path / "work"), max_files=1)
    assert sorted(r.id for r in landed.select("id").collect()) == ["t1", "t2", "t3"]
