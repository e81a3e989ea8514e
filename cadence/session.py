"""Session settings and the shared storage folder used by stored outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution with skew splitting, UTC
# timestamps and the Arrow path for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Settings for a large cluster, on top of RECOMMENDED_CONF: start shuffles
# with many partitions and let adaptive execution coalesce them toward
# ~256 MB, split skewed join partitions early, read ~256 MB per scan task,
# and keep streaming state in RocksDB on the executors' local disks with
# checkpoints in the shared folder (spark.checkpoint.dir, set by the cluster).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cadence") -> SparkSession:
    """A local session for tests and command-line runs, with no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored outputs.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="cadence-")
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    For inputs that several passes or actions read (iterations, model fits,
    branches of one job): the plan runs once, the lineage is cut, and unlike
    a cache the result survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Removes a query's shuffle files at its end, not at some later garbage collection of the driver.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What a write inside shuffles is removed from the executors' disks as the write ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own in the shared folder and read back.

    For the smaller side of a join whose key can be hot. Spark knows a stored
    table's size, so it broadcasts a small one; a large one it shuffles for
    the join alone, which adaptive execution may then split at hot keys. A
    side that comes straight from a window or an aggregation keeps that
    partitioning and can't be split.

    What the write shuffled is removed from the executors' disks as it ends,
    so a job of several stored steps needs room for its largest step only.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
