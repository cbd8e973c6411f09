"""Session helpers: time zone, shared work folders and guarded broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (rows) that jobs will broadcast; larger ones are shuffled instead.
BROADCAST_ROW_LIMIT = 200_000
# Rows that a task sorts or groups at once.
TASK_ROWS = 500_000


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps in this library are UTC instants; parse and format them in UTC.

    Tables are written with microsecond timestamps, which Parquet readers can skip
    row groups on (the legacy INT96 encoding gets no statistics).
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    On a cluster this is a shared file system every executor can reach.  A session
    that names none gets a fresh local folder on a local master and an error on any other.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        configured = tempfile.mkdtemp(prefix="roadflow-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/roadflow/{job}-{uuid.uuid4().hex[:12]}"


def dimension(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension table for broadcast after checking that it is small.

    The check counts rows (cheap on Parquet metadata).  A table over the limit is
    returned unchanged so the planner shuffles it like any other join side.
    """
    if df.count() <= limit:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an iterative result in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when its input yields fewer splits than cores.

    CPU-heavy row work (JSON parsing) right after a scan of few, large Parquet row
    groups would otherwise run in a handful of tasks.  A large input already has more
    splits than cores and is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def task_count(df: DataFrame) -> int:
    """Tasks among which to deal a table, so that the share of one doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS + 1)


# Setting for the number of state partitions of a streaming query; one per core if unset.
STATE_PARTITIONS = "spark.roadflow.statePartitions"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    configured = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, configured)


def unsorted_parts(spark: SparkSession):
    """Write tables of a few partition values inside the block without sorting them by these."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "8")


def timer_state(spark: SparkSession):
    """Give streaming queries started inside the block the state store that timers need."""
    return _setting(spark, "spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def state_width(spark: SparkSession):
    """Size the state partitions of streaming queries started inside the block.

    A streaming query fixes its shuffle (state) partition count when its checkpoint is
    first created, so it must suit what the topic may grow to, not what it holds now: it
    comes from STATE_PARTITIONS or the cluster's cores.  The session's own setting is
    restored afterwards.
    """
    width = int(spark.conf.get(STATE_PARTITIONS, None) or spark.sparkContext.defaultParallelism)
    return _setting(spark, "spark.sql.shuffle.partitions", str(width))
