"""Streaming jobs over the position topic.

Each job reads the topic table of a tables folder as a stream, runs its query over
everything available (``availableNow``: the data as one micro-batch, then a batch
without data that lets the watermark close finished groups), writes to a checkpointed
sink below ``out_dir`` and returns the sink read back.  The operators of
:mod:`roadflow.streaming.consumer` run unchanged on a broker stream from
``topic_stream(spark, ..., fmt="kafka", options=...)`` under a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.ordering import range_ordered, with_global_index
from roadflow.operators.messages import DECODED_CTE
from roadflow.session import dimension, ensure_utc, state_width, timer_state, work_dir
from roadflow.sources import keyed, tables
from roadflow.streaming import consumer, lateness, travel
from roadflow.streaming.runner import drain, drain_all, topic_stream

TOPIC_FILE = "position_messages.parquet"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return topic_stream(spark, tables_dir, file_name=TOPIC_FILE)


def _positions(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    # The source sets the splits: file splits, topic partitions or the minPartitions option.
    return consumer.decoded(_topic(spark, tables_dir), *keep)


def _run(spark: SparkSession, tables_dir: str, df: DataFrame, job: str, out_dir: str | None,
         mode: str = "append") -> DataFrame:
    out_dir = out_dir or work_dir(spark, job)
    with state_width(spark):
        drain(df.writeStream.format("parquet").outputMode(mode),
              checkpoint=f"{out_dir}/_checkpoint", path=f"{out_dir}/table")
    return spark.read.schema(df.schema).parquet(f"{out_dir}/table")


def _by_date(df: DataFrame) -> DataFrame:
    """Add the UTC event date that stored tables are partitioned by."""
    return df.withColumn("event_date", F.to_date("time"))


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """A stored table written by a date-partitioned sink, read back without the date."""
    return spark.read.schema(_by_date(df).schema).parquet(path).select(*df.columns)


def traffic_stream_consumer(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            show_batches: bool = False, results_format: str = "parquet",
                            results_options: dict | None = None) -> DataFrame:
    """Decode the topic, store raw positions, keep and store watermarked link statistics
    and publish them keyed by link, as three independently checkpointed queries.

    ``show_batches`` adds a console sink printing up to 20 statistics rows per batch.
    ``results_format="kafka"`` with ``results_options`` (servers, topic) publishes the
    results to a broker instead of the ``results_topic`` folder.
    """
    out_dir = out_dir or work_dir(spark, "traffic-consumer")
    positions = _positions(spark, tables_dir)
    stats = consumer.link_stats(positions)
    results = consumer.result_messages(stats)
    queries = [
        (_by_date(positions).writeStream.format("parquet").outputMode("append").partitionBy("event_date")
         .queryName("raw_positions"), f"{out_dir}/_checkpoints/raw", f"{out_dir}/raw_positions"),
        (_by_date(stats).writeStream.format("parquet").outputMode("append").partitionBy("event_date")
         .queryName("link_stats"), f"{out_dir}/_checkpoints/stats", f"{out_dir}/link_stats"),
        (results.writeStream.format(results_format).options(**(results_options or {}))
         .outputMode("append").queryName("results_topic"),
         f"{out_dir}/_checkpoints/results", None if results_format == "kafka" else f"{out_dir}/results_topic"),
    ]
    if show_batches:
        queries.append((stats.writeStream.format("console").outputMode("append").option("numRows", 20),
                        f"{out_dir}/_checkpoints/console", None))
    with state_width(spark):
        drain_all(spark, queries)
    return _store(spark, stats, f"{out_dir}/link_stats")


def stream_raw_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every decoded message, late or malformed, to the raw positions table.

    The table is partitioned by event date, so time-range questions read only the days
    they ask about.
    """
    out_dir = out_dir or work_dir(spark, "raw-sink")
    positions = _positions(spark, tables_dir)
    with state_width(spark):
        drain(_by_date(positions).writeStream.format("parquet").outputMode("append").partitionBy("event_date"),
              checkpoint=f"{out_dir}/_checkpoint", path=f"{out_dir}/table")
    return _store(spark, positions, f"{out_dir}/table")


def stream_link_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, tables_dir,
                consumer.link_stats(_positions(spark, tables_dir)), "stream-link-stats", out_dir)


def stream_results_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finalised link statistics published keyed by link; a repeated delivery counts once."""
    stats = consumer.link_stats(_positions(spark, tables_dir))
    return _run(spark, tables_dir, consumer.result_messages(stats), "results-topic", out_dir).distinct()


def stream_windowed_link_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, tables_dir,
                consumer.windowed_link_counts(_positions(spark, tables_dir)), "windowed-counts", out_dir)


def stream_sliding_link_speed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, tables_dir,
                consumer.sliding_link_speed(_positions(spark, tables_dir)), "sliding-speed", out_dir)


def stream_platoon_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, tables_dir,
                consumer.platoon_sessions(_positions(spark, tables_dir)), "platoon-sessions", out_dir)


def stream_dedup_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = consumer.dedup_positions(_positions(spark, tables_dir, "partition", "offset"))
    return _run(spark, tables_dir, rows, "dedup-positions", out_dir)


def stream_link_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    links = dimension(tables.read_links(spark, tables_dir))
    return _run(spark, tables_dir,
                consumer.link_alerts(_positions(spark, tables_dir), links), "link-alerts", out_dir)


def stream_link_enrichment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    links = dimension(tables.read_links(spark, tables_dir))
    return _run(spark, tables_dir,
                consumer.link_enrichment(_positions(spark, tables_dir), links), "enrichment", out_dir)


def stream_link_travel_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live travel times per link and five minutes, from state kept for each platoon."""
    with timer_state(spark):
        return _run(spark, tables_dir, travel.link_travel_times(_positions(spark, tables_dir)), "travel-times", out_dir)


def stream_arrival_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run(spark, tables_dir, consumer.arrival_monitor(_topic(spark, tables_dir)), "arrival-monitor", out_dir)


def _upsert_sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, target, batch_id)
    return write


def stream_stats_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming link statistics upserted per micro-batch into a table keyed on (link, time).

    A batch is written under its batch id, so a replayed batch rewrites the same rows;
    readers keep, per key, the row of the newest batch.
    """
    out_dir = out_dir or work_dir(spark, "stats-upsert")
    stats = consumer.link_stats(_positions(spark, tables_dir))
    with state_width(spark):
        drain(stats.writeStream.outputMode("append").foreachBatch(_upsert_sink(f"{out_dir}/table")),
              checkpoint=f"{out_dir}/_checkpoint")
    return latest_per_key(keyed.read_batches(spark, f"{out_dir}/table", schemas.LINK_STATS), ["link", "time"])


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest batch."""
    others = [c for c in batches.columns if c not in keys and c != "batch_id"]
    best = batches.groupBy(*keys).agg(F.max(F.struct("batch_id", *others)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def stream_platoon_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-platoon state kept by Spark's state store (update mode), upserted by platoon."""
    out_dir = out_dir or work_dir(spark, "platoon-state")
    updates = consumer.platoon_state_updates(_positions(spark, tables_dir, "timestamp", "partition", "offset"))
    rows = updates.select("name", F.col("latest.time").alias("time"), F.col("latest.link").alias("link"),
                          F.col("latest.position").alias("position"), F.col("latest.speed").alias("speed"),
                          "messages")
    with state_width(spark):
        drain(rows.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{out_dir}/table")),
              checkpoint=f"{out_dir}/_checkpoint")
    return latest_per_key(keyed.read_batches(spark, f"{out_dir}/table", rows.schema), ["name"])


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a watermarked stream drops as late when each message is its own batch."""
    ensure_utc(spark)
    audited = lateness.with_watermark_seen(tables.read_messages(spark, tables_dir))
    return lateness.late_messages(audited)


def stream_stats_excluding_late(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link statistics without the late messages, which go to a quarantine table."""
    ensure_utc(spark)
    out_dir = out_dir or work_dir(spark, "late-quarantine")
    audited = lateness.with_watermark_seen(tables.read_messages(spark, tables_dir))
    lateness.late_messages(audited).write.mode("overwrite").parquet(f"{out_dir}/late_messages")
    return lateness.stats_without_late(audited)


def stream_restart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link statistics over a stream stopped after half the topic and resumed from its checkpoint.

    The topic is split at half its messages in arrival order (a global row number from
    a range-partitioned scan) and copied below ``out_dir`` as two arrivals.  Run 1 reads
    the first half, closes what its watermark allows and stops; run 2 restarts on the
    same checkpoint once the second half has arrived.
    """
    ensure_utc(spark)
    out_dir = out_dir or work_dir(spark, "stream-restart")
    messages = tables.read_messages(spark, tables_dir)
    indexed = with_global_index(range_ordered(messages, lateness.ARRIVAL_ORDER))
    total = indexed.count()
    half = (total + 1) // 2
    source = f"{out_dir}/topic"
    indexed.where(F.col("row_index") < half).select(*schemas.MESSAGES.fieldNames()) \
        .write.mode("append").parquet(f"{source}/part=1")
    stats_sink, checkpoint = f"{out_dir}/table", f"{out_dir}/_checkpoint"

    def run() -> None:
        stream = topic_stream(spark, source, options={"recursiveFileLookup": "true"})
        stats = consumer.link_stats(consumer.decoded(stream))
        drain(stats.writeStream.format("parquet").outputMode("append"), checkpoint=checkpoint, path=stats_sink)

    with state_width(spark):
        run()
    indexed.where(F.col("row_index") >= half).select(*schemas.MESSAGES.fieldNames()) \
        .write.mode("append").parquet(f"{source}/part=2")
    run()
    return spark.read.parquet(stats_sink)



# Expected-result SQL (DuckDB dialect) for the restarted stream: run 2 drops what is at or
# before run 1's final watermark; the rest is closed by the final watermark.
STREAM_RESTART_SQL = "WITH " + DECODED_CTE + """,
ordered AS (SELECT *, row_number() OVER (ORDER BY timestamp, partition, "offset") AS i,
                   COUNT(*) OVER () AS n FROM decoded),
run1 AS (SELECT MAX(time) - INTERVAL 10 SECOND AS wm1 FROM ordered WHERE i <= (n + 1) // 2),
kept AS (SELECT o.* FROM ordered o, run1
         WHERE o.time IS NOT NULL AND (o.i <= (o.n + 1) // 2 OR run1.wm1 IS NULL OR o.time > run1.wm1))
SELECT link, time, COUNT(name) AS vcount, AVG(speed) AS vspeed FROM kept
WHERE time <= (SELECT MAX(time) FROM decoded) - INTERVAL 10 SECOND
GROUP BY link, time
"""
