"""Profiles of the raw exports as delivered: every raw row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.dates import release_date_format
from cadence.operators import profiling as p
from cadence.schemas import FEATURES, KEY_LABELS, RAW_ARTISTS, RAW_TRACKS
from cadence.sources import tables


def table_profile_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.table_profile(tables.raw_tracks(spark, base_dir))


def table_profile_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.table_profile(tables.raw_artists(spark, base_dir))


def missing_patterns_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.missing_patterns(tables.raw_tracks(spark, base_dir))


def missing_patterns_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.missing_patterns(tables.raw_artists(spark, base_dir))


def followers_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.value_counts(tables.raw_artists(spark, base_dir).select("followers"), "followers")


def explicit_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.value_counts(tables.raw_tracks(spark, base_dir).select("explicit"), "explicit")


def release_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest release-date text, compared in code-point order."""
    return p.column_range(tables.raw_tracks(spark, base_dir), "release_date", "release_date")


def popularity_classes(spark: SparkSession, base_dir: str, cutoff: int = 50) -> DataFrame:
    return p.threshold_classes(tables.raw_tracks(spark, base_dir), "popularity", cutoff)


def valence_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    return p.histogram(tables.raw_tracks(spark, base_dir), "valence", bins)


def popularity_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    return p.histogram(tables.raw_tracks(spark, base_dir), "popularity", bins)


def feature_histograms(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Histograms of all seven audio features, each over its own range."""
    return p.histograms(tables.raw_tracks(spark, base_dir), list(FEATURES), bins)


def key_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return p.key_distribution(tables.raw_tracks(spark, base_dir))


def release_date_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw rows write their release date as a year, month, date or other."""
    return (
        tables.raw_tracks(spark, base_dir)
        .groupBy(release_date_format("release_date").alias("format"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _profile_sql(table: str, schema) -> str:
    names = [f.name for f in schema.fields]
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    parts = [
        f"SELECT '{c}' AS column, '{types[c]}' AS dtype, count(*)::BIGINT AS n_rows, "
        f"count(\"{c}\")::BIGINT AS n_non_null FROM {table}"
        for c in names
    ]
    return "\nUNION ALL ".join(parts)


def _missing_sql(table: str, schema) -> str:
    names = [f.name for f in schema.fields]
    parts = ", ".join(f"CASE WHEN \"{c}\" IS NULL THEN '{c}' END" for c in names)
    return f"SELECT concat_ws(',', {parts}) AS missing_columns, count(*)::BIGINT AS n FROM {table} GROUP BY 1"


def _hist_sql(col: str, bins: int = 50) -> str:
    return f"""WITH v AS (SELECT "{col}"::DOUBLE AS x FROM raw_tracks WHERE "{col}" IS NOT NULL AND NOT isnan("{col}"::DOUBLE)),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((x - s.lo) * {bins} / (s.hi - s.lo)), {bins - 1}) END::INTEGER AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, s.lo + g.bin * (s.hi - s.lo) / {bins} AS lo,
       s.lo + (g.bin + 1) * (s.hi - s.lo) / {bins} AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM range({bins}) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.lo IS NOT NULL"""


TABLE_PROFILE_TRACKS_SQL = _profile_sql("raw_tracks", RAW_TRACKS)
TABLE_PROFILE_ARTISTS_SQL = _profile_sql("raw_artists", RAW_ARTISTS)
MISSING_PATTERNS_TRACKS_SQL = _missing_sql("raw_tracks", RAW_TRACKS)
MISSING_PATTERNS_ARTISTS_SQL = _missing_sql("raw_artists", RAW_ARTISTS)
FOLLOWERS_VALUE_COUNTS_SQL = """SELECT followers, count(*)::BIGINT AS n FROM raw_artists
WHERE followers IS NOT NULL GROUP BY followers ORDER BY n DESC, followers"""
EXPLICIT_VALUE_COUNTS_SQL = """SELECT explicit, count(*)::BIGINT AS n FROM raw_tracks
WHERE explicit IS NOT NULL GROUP BY explicit ORDER BY n DESC, explicit"""
RELEASE_DATE_RANGE_SQL = """SELECT min(release_date) AS min_release_date, max(release_date) AS max_release_date
FROM raw_tracks"""
POPULARITY_CLASSES_SQL = """SELECT popularity >= 50 AS is_popular, count(*)::BIGINT AS n FROM raw_tracks
WHERE popularity IS NOT NULL GROUP BY 1"""
VALENCE_HISTOGRAM_SQL = _hist_sql("valence")
POPULARITY_HISTOGRAM_SQL = _hist_sql("popularity")
FEATURE_HISTOGRAMS_SQL = "\nUNION ALL ".join(f"SELECT '{c}' AS feature, * FROM ({_hist_sql(c)})" for c in FEATURES)
KEY_DISTRIBUTION_SQL = f"""SELECT key, CASE WHEN key BETWEEN 0 AND 11
  THEN ({"[" + ", ".join(f"'{x}'" for x in KEY_LABELS) + "]"})[key + 1] END AS label,
  count(*)::BIGINT AS n FROM raw_tracks WHERE key IS NOT NULL GROUP BY key"""
RELEASE_DATE_FORMATS_SQL = """SELECT CASE
  WHEN release_date IS NULL THEN 'null'
  WHEN regexp_full_match(release_date, '[0-9]{4}') AND release_date <> '0000' THEN 'year'
  WHEN regexp_full_match(release_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'year_month'
  WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(release_date, 4) <> '0000'
       AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN 'date'
  ELSE 'other' END AS format, count(*)::BIGINT AS n
FROM raw_tracks GROUP BY 1"""
