"""Streaming jobs run to completion over the snapshots present in a folder.

Each job streams the table's Parquet files, processes everything available
in micro-batches (``availableNow``), and returns what its sink holds. Given
the same checkpoint and output folders, running it again resumes where the
previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import RAW_ARTISTS, RAW_TRACKS
from cadence.session import run_dir
from cadence.sources.tables import table_path
from cadence.streaming import jobs


def table_stream_source(base_dir: str, name: str) -> str:
    """A glob naming only the table's file or folder, as the stream source."""
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _dirs(spark, name, work_dir):
    root = work_dir or run_dir(spark, name)
    return root, f"{root}/checkpoint"


def stream_track_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root, ck = _dirs(spark, "stream_track_ingest", work_dir)
    stream = jobs.snapshot_stream(spark, table_stream_source(base_dir, "raw_tracks"), RAW_TRACKS, max_files)
    jobs.await_all(jobs.land_tracks(stream, f"{root}/landed", ck))
    return spark.read.schema(RAW_TRACKS).parquet(f"{root}/landed")


def stream_late_arrivals(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root, ck = _dirs(spark, "stream_late_arrivals", work_dir)
    stream = jobs.snapshot_stream(spark, table_stream_source(base_dir, "raw_tracks"), RAW_TRACKS, max_files)
    jobs.await_all(jobs.divert_late(stream, f"{root}/late", f"{root}/on_time", ck))
    return spark.read.schema(
        "id string, exported_at timestamp, ingested_at timestamp, delay_hours double"
    ).parquet(f"{root}/late")


def stream_track_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root, ck = _dirs(spark, "stream_track_upsert", work_dir)
    stream = jobs.snapshot_stream(spark, table_stream_source(base_dir, "raw_tracks"), RAW_TRACKS, max_files)
    jobs.await_all(jobs.upsert_stream(stream, f"{root}/catalog_log", ck, RAW_TRACKS))
    return jobs.read_upserted(spark, f"{root}/catalog_log", RAW_TRACKS)


def stream_artist_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root, ck = _dirs(spark, "stream_artist_upsert", work_dir)
    stream = jobs.snapshot_stream(spark, table_stream_source(base_dir, "raw_artists"), RAW_ARTISTS, max_files)
    jobs.await_all(jobs.upsert_stream(stream, f"{root}/artist_log", ck, RAW_ARTISTS))
    return jobs.read_upserted(spark, f"{root}/artist_log", RAW_ARTISTS)


def stream_daily_export_counts(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    max_files: int | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    root, ck = _dirs(spark, "stream_daily_export_counts", work_dir)
    stream = jobs.snapshot_stream(spark, table_stream_source(base_dir, "raw_tracks"), RAW_TRACKS, max_files)
    jobs.await_all(jobs.daily_counts(stream, f"{root}/counts", ck, max_lateness=max_lateness))
    return jobs.read_daily_counts(spark, f"{root}/counts")


def stream_collab_pair_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root, ck = _dirs(spark, "stream_collab_pair_counts", work_dir)
    stream = jobs.snapshot_stream(spark, table_stream_source(base_dir, "raw_tracks"), RAW_TRACKS, max_files)
    jobs.await_all(jobs.pair_count_stream(stream, f"{root}/out", ck))
    return jobs.read_pair_counts(spark, f"{root}/out")


_NEWEST = "SELECT * FROM raw_tracks QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1"

STREAM_TRACK_INGEST_SQL = "SELECT DISTINCT * FROM raw_tracks"
STREAM_TRACK_UPSERT_SQL = _NEWEST
STREAM_ARTIST_UPSERT_SQL = (
    "SELECT * FROM raw_artists QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1"
)
STREAM_DAILY_EXPORT_COUNTS_SQL = """SELECT (exported_at AT TIME ZONE 'UTC')::DATE AS day,
  count(DISTINCT (id, exported_at))::BIGINT AS n_snapshots, count(DISTINCT id)::BIGINT AS n_tracks
FROM raw_tracks GROUP BY 1"""
STREAM_LATE_ARRIVALS_SQL = """SELECT DISTINCT id, exported_at, ingested_at,
  (epoch_us(ingested_at) - epoch_us(exported_at)) / 3600000000.0 AS delay_hours
FROM raw_tracks WHERE epoch_us(ingested_at) - epoch_us(exported_at) > 24 * 3600000000"""


def _pairs_sql() -> str:
    from cadence.plans.collaboration import COLLAB_PAIRS_BY_ID_SQL

    return COLLAB_PAIRS_BY_ID_SQL


STREAM_COLLAB_PAIR_COUNTS_SQL = _pairs_sql()
