"""The full history of tracks: one row per version with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType, TimestampType

from cadence.operators.snapshots import distinct_rows
from cadence.plans.refresh import merge
from cadence.schemas import RAW_TRACKS
from cadence.session import run_dir
from cadence.sources import tables

#: What a version consists of: every column but the key and the times.
VALUES = [f.name for f in RAW_TRACKS.fields if f.name not in ("id", "exported_at", "ingested_at")]

_STORED = StructType(
    [
        RAW_TRACKS["id"],
        StructField("version", IntegerType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        *(RAW_TRACKS[c] for c in VALUES),
        StructField("seen", ArrayType(TimestampType())),
    ]
)


def versions(snapshots: DataFrame) -> DataFrame:
    """Successive snapshots of an id with equal values are one version.

    ``snapshots`` has each (id, exported_at) once. ``seen`` keeps when a
    version's snapshots were exported, so that one which arrives late can
    still split it.
    """
    by_time = Window.partitionBy("id").orderBy("exported_at")
    said = F.struct(*VALUES)
    new = (F.row_number().over(by_time) == 1) | ~said.eqNullSafe(F.lag(said).over(by_time))
    numbered = snapshots.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(by_time).cast("int"))
    runs = numbered.groupBy("id", "version").agg(
        F.min("exported_at").alias("valid_from"), F.first(said).alias("v"), F.sort_array(F.collect_list("exported_at")).alias("seen")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return runs.select("id", "version", "valid_from", until.alias("valid_to"), "v.*", "seen")


def merge_history(held: DataFrame, batch: DataFrame) -> DataFrame:
    """The versions of all snapshots in ``held`` versions and in the ``batch`` of raw rows."""
    known = held.select("id", F.explode("seen").alias("exported_at"), *VALUES)
    return versions(distinct_rows(known.unionByName(batch.select("id", "exported_at", *VALUES)), ["id", "exported_at"]))


def track_history(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge every raw track snapshot into a stored history; returns all versions with their periods.

    Batches can come in any order and again: the history is that of all their
    snapshots together. A merge rewrites only the partitions it has ids of.
    """
    out = history_dir or run_dir(spark, "track_history")
    return merge(out, tables.raw_tracks(spark, base_dir), _STORED, merge_history).drop("seen")


TRACK_HISTORY_SQL = f"""WITH s AS (
  SELECT DISTINCT ON (id, exported_at) *, {{{", ".join(f"'{c}': {c}" for c in VALUES)}}} AS said FROM raw_tracks),
n AS (SELECT *, (row_number() OVER t = 1 OR said IS DISTINCT FROM lag(said) OVER t)::INTEGER AS new
      FROM s WINDOW t AS (PARTITION BY id ORDER BY exported_at)),
v AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY exported_at)::INTEGER AS version FROM n),
r AS (SELECT id, version, min(exported_at) AS valid_from, {", ".join(f"any_value({c}) AS {c}" for c in VALUES)}
      FROM v GROUP BY id, version)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, {", ".join(VALUES)} FROM r"""
