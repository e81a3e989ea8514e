"""Streaming jobs: landing, upserts, daily counts, late rows and pair counts.

Every job reads Parquet snapshot files as they arrive in a folder (or a glob),
keeps its progress in a checkpoint folder and writes through a sink that
survives restarts:

* the Parquet file sink, whose commit log makes appends exactly-once;
* ``foreachBatch`` appends to logs of committed parts (see
  ``cadence.sources.versioned``) whose readers resolve a replayed batch, or
  merges into small versioned tables tagged with the batch id, so a batch
  replayed after a failure finds its commit and does not apply twice.

Per-key state (newest row per id, seen (day, id) pairs, each track's current
credit list) lives in Spark's state store, so each micro-batch costs what it
touches rather than the size of the tables it maintains.

Repeated deliveries are identical rows with the same ``ingested_at``. The state
store remembers every delivered snapshot's key, so no row is lost however late
it comes; where arrival order is certain, ``arrival_slack`` lets it forget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.dates import utc_day
from cadence.functions.lists import list_elements
from cadence.operators.credits import ordered_pairs_in_list
from cadence.operators.snapshots import latest
from cadence.schemas import RAW_TRACKS
from cadence.session import stored
from cadence.sources import versioned


def snapshot_stream(spark: SparkSession, source: str, schema=RAW_TRACKS, max_files: int | None = None) -> DataFrame:
    """Snapshot files arriving under ``source``, read with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def distinct_deliveries(stream: DataFrame, arrival_slack: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a snapshot.

    With ``arrival_slack``, such as ``"1 day"``, keys older than the newest
    arrival by more than that leave the state; rows that come later still are
    dropped.
    """
    if arrival_slack:
        stream = stream.withWatermark("ingested_at", arrival_slack)
    return stream.dropDuplicates(["id", "exported_at", "ingested_at"])


def _run(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer


def land_tracks(stream: DataFrame, table_dir: str, checkpoint: str, once: bool = True, arrival_slack: str | None = None):
    """Append each distinct delivered snapshot once to a raw Parquet table."""
    w = _run(distinct_deliveries(stream, arrival_slack).writeStream.format("parquet").outputMode("append"), checkpoint, once)
    return w.start(table_dir)


def divert_late(stream: DataFrame, late_dir: str, on_time_dir: str, checkpoint: str, once: bool = True, max_delay_hours: float = 24.0):
    """Snapshots ingested more than ``max_delay_hours`` after export go to a late table.

    On-time snapshots flow on to their own table. Both are file sinks fed by
    one deduplicated stream, each with its own checkpoint.
    """
    delay = (F.unix_micros("ingested_at") - F.unix_micros("exported_at")) / F.lit(3_600_000_000.0)
    rows = distinct_deliveries(stream).withColumn("delay_hours", delay)
    late = rows.where(F.col("delay_hours") > max_delay_hours).select("id", "exported_at", "ingested_at", "delay_hours")
    on_time = rows.where(~(F.col("delay_hours") > max_delay_hours)).drop("delay_hours")
    q1 = _run(late.writeStream.format("parquet"), f"{checkpoint}/late", once).start(late_dir)
    q2 = _run(on_time.writeStream.format("parquet"), f"{checkpoint}/on_time", once).start(on_time_dir)
    return [q1, q2]


def upsert_stream(stream: DataFrame, log_dir: str, checkpoint: str, schema, once: bool = True):
    """Keep the newest snapshot per id in the state store; log each batch's changes.

    A streaming aggregation keyed by id keeps the newest row (by
    ``exported_at``) in the state store, which is partitioned by id across
    executors and checkpointed incrementally. In update mode each batch emits
    only the ids it touched, with their newest row so far, and those rows are
    appended to a change log: a batch costs what it touches, never a rewrite
    of the catalog. The catalog is the newest row per id over the log
    (``read_upserted``); a replayed batch appends identical rows, which that
    read resolves.
    """
    cols = [f.name for f in schema.fields]
    newest = (
        stream.groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("exported_at")).alias("row"))
        .select("row.*")
    )

    def append(batch: DataFrame, batch_id: int):
        versioned.append_part(batch, log_dir, f"b{batch_id:012d}")

    return _run(newest.writeStream.outputMode("update").foreachBatch(append), checkpoint, once).start()


def read_upserted(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """The catalog kept by ``upsert_stream``: newest row per id over its change log."""
    return latest(versioned.read_log(spark, log_dir, schema))


def compact_upserts(spark: SparkSession, log_dir: str, schema) -> str | None:
    """Fold the change log into one compaction part, so reads stop growing with it.

    Safe to run beside the stream: the compaction covers the batches
    committed when it starts, and later batch parts are read on top of it.
    Returns the new part's folder, or None when there is nothing to fold.
    """
    upto = versioned.last_batch(spark, log_dir)
    if upto is None:
        return None
    covered = versioned.committed_parts(spark, log_dir)
    folded = latest(spark.read.schema(schema).parquet(*covered))
    return versioned.append_part(folded, log_dir, f"c{upto:012d}")


def _replace_keys(table_dir: str, key: str, schema: str):
    """A batch function that replaces the rows of the keys it receives."""

    def merge(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        tag = f"b{batch_id}"
        if versioned.has_tag(spark, table_dir, tag):
            return
        current = versioned.read_current(spark, table_dir, schema)
        kept = current.join(batch.select(key), key, "left_anti")
        versioned.commit(kept.unionByName(batch.select(*current.columns)), table_dir, tag)

    return merge


def daily_counts(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True, max_lateness: str | None = None):
    """Per export day (UTC): distinct snapshots and distinct track ids, kept current.

    Two stateful aggregations in update mode: distinct snapshots per day
    (repeated deliveries dropped) and distinct (day, id) pairs.
    Each emits the new totals of the days a batch touched, which replace those
    days in a small versioned table.

    By default every row counts however late it arrives, so the (day, id)
    pairs stay in the state store (RocksDB on a cluster). With
    ``max_lateness`` (e.g. ``"14 days"``) a watermark on the export day lets
    the store forget days older than that, and rows later than it no longer
    change their day.
    """
    day = utc_day("exported_at").alias("day")
    snaps = (
        distinct_deliveries(stream)
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("n_snapshots"))
    )
    day_micros = F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)) * F.lit(86_400_000_000)
    per_day = stream.select(
        F.timestamp_micros(day_micros.cast("long")).alias("day_start"),
        utc_day("exported_at").alias("day"),
        "id",
    )
    if max_lateness:
        per_day = per_day.withWatermark("day_start", max_lateness)
    ids = (
        per_day.dropDuplicates(["day_start", "id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_tracks"))
    )
    q1 = _run(
        snaps.writeStream.outputMode("update").foreachBatch(
            _replace_keys(f"{out_dir}/snapshots", "day", "day date, n_snapshots bigint")
        ),
        f"{checkpoint}/snapshots",
        once,
    ).start()
    q2 = _run(
        ids.writeStream.outputMode("update").foreachBatch(
            _replace_keys(f"{out_dir}/tracks", "day", "day date, n_tracks bigint")
        ),
        f"{checkpoint}/tracks",
        once,
    ).start()
    return [q1, q2]


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    snaps = versioned.read_current(spark, f"{out_dir}/snapshots", "day date, n_snapshots bigint")
    ids = versioned.read_current(spark, f"{out_dir}/tracks", "day date, n_tracks bigint")
    return snaps.join(ids, "day").select("day", "n_snapshots", "n_tracks")


LIST_SCHEMA = "id string, exported_at timestamp, ids string"
DELTA_SCHEMA = "artist string, artist2 string, n bigint"


def _pair_deltas(changed: DataFrame, logged: DataFrame) -> DataFrame:
    """What newer credit lists add to the pair counts, less what the logged lists they replace gave."""
    touched = logged.join(changed.select(F.col("id").alias("touched")), F.col("id") == F.col("touched"), "left_semi")
    old = latest(touched).select(F.col("id").alias("old_id"), F.col("exported_at").alias("old_at"), F.col("ids").alias("old_ids"))
    newer = changed.join(old, F.col("id") == F.col("old_id"), "left").where(F.col("old_at").isNull() | (F.col("exported_at") > F.col("old_at")))

    def signed(text: str, sign: int) -> F.Column:
        return F.transform(ordered_pairs_in_list(list_elements(text)), lambda p: F.struct(p.artist.alias("artist"), p.artist2.alias("artist2"), F.lit(sign).alias("n")))

    pairs = newer.select(F.explode(F.concat(signed("ids", 1), signed("old_ids", -1))).alias("p")).select("p.*")
    return pairs.groupBy("artist", "artist2").agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def pair_count_stream(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Artist-id pair counts over each track's newest snapshot, as a log of signed changes.

    The state store keeps each track's newest credit list. A batch compares
    the lists it touched with those logged before it and logs by how much each
    pair's count changes, then the lists. A batch's changes are logged before
    its lists, and a part that exists isn't written again, so a batch replayed
    after a failure counts once. Pair counts are the sums of the log
    (``read_pair_counts``); ``compact_pair_counts`` keeps both logs short.
    """
    newest = (
        stream.groupBy("id")
        .agg(F.max_by(F.struct("exported_at", F.col("id_artists").alias("ids")), F.col("exported_at")).alias("row"))
        .select("id", "row.*")
    )
    deltas, lists = f"{out_dir}/pair_deltas", f"{out_dir}/track_lists"

    def log(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        batch = stored(batch, "touched_lists")  # read twice
        if not versioned.has_batch(spark, deltas, batch_id):
            logged = versioned.read_log(spark, lists, LIST_SCHEMA)
            versioned.append_part(_pair_deltas(batch, logged), deltas, f"b{batch_id:012d}")
        if not versioned.has_batch(spark, lists, batch_id):
            versioned.append_part(batch, lists, f"b{batch_id:012d}")

    return _run(newest.writeStream.outputMode("update").foreachBatch(log), checkpoint, once).start()


def read_pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = versioned.read_log(spark, f"{out_dir}/pair_deltas", DELTA_SCHEMA)
    return changes.groupBy("artist", "artist2").agg(F.sum("n").alias("num_collabs")).where(F.col("num_collabs") != 0)


def compact_pair_counts(spark: SparkSession, out_dir: str) -> None:
    """Fold the logs of pair counts and credit lists into one part each; safe beside the stream."""
    compact_upserts(spark, f"{out_dir}/track_lists", LIST_SCHEMA)
    deltas = f"{out_dir}/pair_deltas"
    upto = versioned.last_batch(spark, deltas)
    if upto is not None:
        covered = spark.read.schema(DELTA_SCHEMA).parquet(*versioned.committed_parts(spark, deltas))
        versioned.append_part(covered.groupBy("artist", "artist2").agg(F.sum("n").alias("n")), deltas, f"c{upto:012d}")


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()

