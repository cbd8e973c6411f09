"""Jobs of the live consumer: questions over its stores, a paced replay, and hourly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import rangeq
from roadflow.operators.messages import DECODED_CTE
from roadflow.operators.replay import LOG_LINK_STATS_SQL
from roadflow.plans.stores import RANGE_END, RANGE_START
from roadflow.plans.streams import TOPIC_FILE
from roadflow.session import ensure_utc, state_width, work_dir
from roadflow.sources import files, segments, tables
from roadflow.streaming import consumer, live
from roadflow.streaming.pacing import Replay
from roadflow.streaming.runner import drain, topic_stream


def live_traffic_answers(spark: SparkSession, tables_dir: str, range_start=RANGE_START, range_end=RANGE_END,
                         store: str | None = None) -> DataFrame:
    """Consume the topic into the raw and statistics tables of ``store`` until it is read, then
    ask these tables for the least used link, the fastest link and the longest route."""
    rangeq.check_bounds(range_start, range_end)
    ensure_utc(spark)
    store = store or work_dir(spark, "live-store")
    queries = live.start(spark, topic_stream(spark, tables_dir, file_name=TOPIC_FILE), store)
    live.run_until(queries, live.all_read(queries))
    return rangeq.traffic_answers(segments.read(spark, f"{store}/{live.RAW}"),
                                  segments.read(spark, f"{store}/{live.STATS}"), range_start, range_end)


def replay_into_live_consumer(spark: SparkSession, tables_dir: str, pace: int = 2880,
                              out_dir: str | None = None) -> DataFrame:
    """Replay the log into a topic, ``pace`` ticks a second, while the consumer reads it.

    The consumer ends once the last tick is sent and read; its link statistics are returned."""
    ensure_utc(spark)
    out_dir = out_dir or work_dir(spark, "paced-replay")
    sender = Replay(tables.read_log(spark, tables_dir), out_dir, pace)
    readers = live.start(spark, sender.stream(spark), f"{out_dir}/store")
    read = live.all_read(readers)
    live.run_until([sender.query, *readers], lambda: sender.ended() and read())
    return segments.read(spark, f"{out_dir}/store/{live.STATS}")


RUNS = ("run_hour timestamp, messages bigint, watermark timestamp, late_messages bigint, emitted_groups bigint, "
        "open_groups bigint")


def hourly_consumer_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         delay_seconds: int = 10) -> DataFrame:
    """Run the statistics query once for each hour of arrivals instead of live.

    Each run resumes the last one's checkpoint, reads its hour, closes what the watermark
    allows and appends it to a table that merges its own small files.  The report has a row
    for each run, from the metrics that the query itself gathers: messages read, those too
    late for the statistics, groups emitted and groups still open in the state."""
    ensure_utc(spark)
    out_dir = out_dir or work_dir(spark, "hourly-runs")
    hour = F.date_format(F.date_trunc("hour", "timestamp"), "yyyyMMddHH")
    (tables.read_messages(spark, tables_dir).withColumn("hour", hour)
     .write.partitionBy("hour").parquet(f"{out_dir}/arrivals"))
    hours = sorted(n for n in files.names(spark, f"{out_dir}/arrivals") if n.startswith("hour="))
    files.make_folder(spark, f"{out_dir}/topic")
    report, latest = [], None
    with state_width(spark):
        for name in hours:
            files.move(spark, f"{out_dir}/arrivals/{name}", f"{out_dir}/topic/{name}")  # the hour's messages arrive
            before = None if latest is None else latest - delay_seconds * 1_000_000
            counts, latest = _hourly_run(spark, out_dir, before, latest)
            report.append((name[5:], None if latest is None else latest - delay_seconds * 1_000_000, *counts))
    rows = spark.createDataFrame(report, "hour string, watermark bigint, messages bigint, late_messages bigint, "
                                         "emitted_groups bigint, open_groups bigint")
    return rows.select(F.to_timestamp("hour", "yyyyMMddHH").alias("run_hour"), "messages",
                       F.timestamp_micros("watermark").alias("watermark"), "late_messages", "emitted_groups",
                       "open_groups")


def _hourly_run(spark: SparkSession, out_dir: str, watermark: int | None,
                latest: int | None) -> tuple[tuple[int, int, int, int], int | None]:
    """One run over what has arrived: messages, late ones, emitted and open groups, and the
    latest time so far (microseconds)."""
    at = F.unix_micros("time")
    late = F.lit(False) if watermark is None else F.coalesce(at <= watermark, F.lit(False))
    topic = topic_stream(spark, f"{out_dir}/topic", options={"recursiveFileLookup": "true"})
    read = consumer.decoded(topic).observe(
        "read", F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late"), F.max(at).alias("latest"))
    stats = consumer.link_stats(read).observe("emitted", F.count(F.lit(1)).alias("groups"))
    segments.create(spark, f"{out_dir}/{live.STATS}", stats.schema)
    query = drain(live.appending(stats, f"{out_dir}/{live.STATS}"), checkpoint=f"{out_dir}/checkpoint")
    messages = dropped = groups = still_open = 0
    for progress in query.recentProgress:
        seen, out = (progress.observedMetrics.get(k) for k in ("read", "emitted"))
        if seen is not None and progress.numInputRows:
            messages, dropped = messages + seen["messages"], dropped + seen["late"]
            latest = max((t for t in (latest, seen["latest"]) if t is not None), default=None)
        groups += out["groups"] if out is not None else 0
        if progress.stateOperators:
            still_open = progress.stateOperators[0].numRowsTotal
    return (messages, dropped, groups, still_open), latest


# Expected-result SQL (DuckDB dialect).  The stores hold what one pass over the topic leaves in them.
LIVE_TRAFFIC_ANSWERS_SQL = f"""WITH {DECODED_CTE},
stored_positions AS (SELECT * FROM decoded),
stored_link_stats AS (
  SELECT link, time, COUNT(name) AS vcount, AVG(speed) AS vspeed FROM decoded
  WHERE time <= (SELECT MAX(time) FROM decoded) - INTERVAL 10 SECOND GROUP BY link, time)
{rangeq.TRAFFIC_ANSWERS_SQL}"""

REPLAY_INTO_LIVE_CONSUMER_SQL = f"""WITH stats AS ({LOG_LINK_STATS_SQL})
SELECT * FROM stats WHERE time <= (SELECT MAX(time) FROM stats) - INTERVAL 10 SECOND"""

HOURLY_CONSUMER_RUNS_SQL = f"""WITH {DECODED_CTE},
hours AS (
  SELECT date_trunc('hour', timestamp) AS run_hour, COUNT(*) AS messages, MAX(time) AS latest FROM decoded GROUP BY 1),
marks AS (
  SELECT run_hour, messages, MAX(latest) OVER (ORDER BY run_hour) - INTERVAL 10 SECOND AS watermark FROM hours),
runs AS (SELECT *, lag(watermark) OVER (ORDER BY run_hour) AS before FROM marks),
kept AS (
  SELECT r.run_hour, d.link, d.time, COALESCE(d.time <= r.before, false) AS late
  FROM decoded d JOIN runs r ON r.run_hour = date_trunc('hour', d.timestamp)),
groups AS (SELECT link, time, MIN(run_hour) AS since FROM kept WHERE NOT late AND time IS NOT NULL GROUP BY ALL)
SELECT r.run_hour, r.messages, r.watermark,
       (SELECT COUNT(*) FROM kept k WHERE k.run_hour = r.run_hour AND k.late) AS late_messages,
       COUNT(g.time) FILTER (WHERE g.time <= r.watermark AND (r.before IS NULL OR g.time > r.before)) AS emitted_groups,
       COUNT(g.time) FILTER (WHERE g.time > r.watermark) AS open_groups
FROM runs r LEFT JOIN groups g ON g.since <= r.run_hour GROUP BY ALL"""
