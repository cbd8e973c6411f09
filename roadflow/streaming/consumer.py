"""Streaming consumers of the position topic.

Decoding, the watermarked per-link statistics, the raw and statistics sinks and the
keyed result topic are plain streaming DataFrame plans; each sink keeps its own
checkpoint so it resumes without loss or repeats.  Stateful steps use Spark's
built-in state (aggregations, windows, session windows, deduplication); none needs
custom Python state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.codec import decode_messages, result_message
from roadflow.operators.messages import DECODED_CTE


def decoded(messages: DataFrame, *keep: str) -> DataFrame:
    """Position rows decoded from a (streaming or batch) topic DataFrame."""
    return decode_messages(messages, *keep)


def link_stats(positions: DataFrame, delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Watermarked count of named rows and mean speed per link and exact instant.

    In append mode each group is emitted once, when the watermark passes its time.
    Rows without a time are dropped first: their group could never be closed.  The filter stands
    behind the watermark, since it would move before the decoding otherwise and parse each
    message for itself.
    """
    return (positions.withWatermark("time", delay)
            .where(F.col("time").isNotNull())
            .groupBy("link", "time")
            .agg(F.count("name").alias("vcount"), F.avg("speed").alias("vspeed")))


def result_messages(stats: DataFrame) -> DataFrame:
    """Statistics rows as (key, value) result messages keyed by link."""
    return result_message(stats)


def windowed_link_counts(positions: DataFrame, width: str = "1 minute",
                         delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Observations and mean speed per link in tumbling event-time windows."""
    agg = (positions.where(F.col("time").isNotNull())
           .withWatermark("time", delay)
           .groupBy("link", F.window("time", width).alias("w"))
           .agg(F.count("name").alias("observations"), F.avg("speed").alias("mean_speed")))
    return agg.select("link", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "observations", "mean_speed")


def sliding_link_speed(positions: DataFrame, width: str = "5 minutes", slide: str = "1 minute",
                       delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Mean speed per link over sliding event-time windows."""
    agg = (positions.where(F.col("time").isNotNull())
           .withWatermark("time", delay)
           .groupBy("link", F.window("time", width, slide).alias("w"))
           .agg(F.count("name").alias("observations"), F.avg("speed").alias("mean_speed")))
    return agg.select("link", F.col("w.start").alias("window_start"), "observations", "mean_speed")


# A session closes when the next sighting is 60 s or more after the last one.  Spark
# merges sessions whose windows touch, so the window is one microsecond shorter and the
# reported end is put back at last sighting + 60 s.
SESSION_GAP_SECONDS = 60


def platoon_sessions(positions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                     delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Activity sessions per platoon: rows, distinct links, start and end."""
    gap = f"{gap_seconds - 1} seconds 999999 microseconds"
    # Rows without a name advance the watermark too, so they go only behind it; naming the
    # time in the condition keeps Spark from moving it forward.
    agg = (positions.withWatermark("time", delay)
           .where(F.col("name").isNotNull() | F.col("time").isNull())
           .groupBy("name", F.session_window("time", gap).alias("s"))
           .agg(F.count(F.lit(1)).alias("positions"), F.collect_set("link").alias("_links"),
                F.max("time").alias("_last")))
    return agg.select(
        "name", F.col("s.start").alias("session_start"),
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("_last")).alias("session_end"),
        "positions", F.size("_links").cast("bigint").alias("links"))


def dedup_positions(positions: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """One row per (name, time); state for an instant is dropped once the watermark passes it."""
    return (positions.where(F.col("time").isNotNull() & F.col("name").isNotNull())
            .withWatermark("time", delay)
            .dropDuplicates(["name", "time"]))


def platoon_state_updates(positions: DataFrame) -> DataFrame:
    """Per platoon, the latest row and the number of rows so far (update mode).

    The latest row is the largest (time, has position, position, arrival) struct, a
    built-in aggregate that Spark keeps in its state store and combines partially.
    """
    rows = positions.where(F.col("time").isNotNull() & F.col("name").isNotNull())
    latest = F.max(F.struct(
        F.col("time"), F.col("position").isNotNull().alias("has_position"), F.col("position"),
        F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("link"), F.col("speed")))
    return rows.groupBy("name").agg(latest.alias("latest"), F.count(F.lit(1)).alias("messages"))


def link_alerts(positions: DataFrame, links: DataFrame, width: str = "1 minute",
                min_obs: int = 3, ratio: float = 0.3, delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """One-minute windows where a link's mean speed is below ratio x free-flow speed.

    ``links`` is the static, size-checked network joined to the stream.
    """
    net = links.select(F.col("link").alias("_lk"), "free_flow_speed")
    # Rows on unknown links or without one advance the watermark too: it comes before the
    # join, and a null-safe condition keeps Spark from filtering links in front of it.
    rows = positions.where(F.col("time").isNotNull()).withWatermark("time", delay)
    agg = (rows.join(net, rows["link"].eqNullSafe(net["_lk"]))
           .groupBy("link", "free_flow_speed", F.window("time", width).alias("w"))
           .agg(F.avg("speed").alias("mean_speed"), F.count("speed").alias("observations")))
    return (agg.where((F.col("observations") >= min_obs)
                      & (F.col("mean_speed") < F.lit(ratio) * F.col("free_flow_speed")))
            .select("link", F.col("w.start").alias("window_start"), "mean_speed", "free_flow_speed",
                    "observations"))


def link_enrichment(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Decoded positions joined to their link's length and free-flow speed."""
    net = links.select(F.col("link").alias("_lk"), "length", "free_flow_speed")
    rows = positions.join(net, positions["link"] == net["_lk"])
    return rows.select(*schemas.POSITION_COLUMNS, "length", "free_flow_speed",
                       (F.col("position") / F.col("length")).alias("share"))


def arrival_monitor(messages: DataFrame, width: str = "1 minute",
                    delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Per arrival-time window: messages and undecodable messages."""
    dec = decode_messages(messages, "timestamp")
    all_null = F.lit(True)
    for c in schemas.POSITION_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    agg = (dec.withWatermark("timestamp", delay)
           .groupBy(F.window("timestamp", width).alias("w"))
           .agg(F.count(F.lit(1)).alias("messages"), F.count_if(all_null).alias("undecodable")))
    return agg.select(F.col("w.start").alias("window_start"), "messages", "undecodable")


# Expected-result SQL (DuckDB dialect) for the final state of the streaming jobs after the
# whole topic arrives as one micro-batch followed by one batch without data.
_TIMED = "WITH " + DECODED_CTE + """,
timed AS (SELECT * FROM decoded WHERE time IS NOT NULL),
horizon AS (SELECT MAX(time) - INTERVAL 10 SECOND AS wm FROM timed)"""

STREAM_LINK_STATS_SQL = _TIMED + """
SELECT link, time, COUNT(name) AS vcount, AVG(speed) AS vspeed
FROM timed, horizon WHERE time <= wm GROUP BY link, time
"""

STREAM_RAW_SINK_SQL = "WITH " + DECODED_CTE + """
SELECT name, dn, origin, destination, time, link, position, spacing, speed FROM decoded
"""

STREAM_WINDOWED_LINK_COUNTS_SQL = _TIMED + """
SELECT link, time_bucket(INTERVAL 1 MINUTE, time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, time) + INTERVAL 1 MINUTE AS window_end,
       COUNT(name) AS observations, AVG(speed) AS mean_speed
FROM timed, horizon GROUP BY 1, 2, 3 HAVING ANY_VALUE(wm) >= window_end
"""

STREAM_SLIDING_LINK_SPEED_SQL = _TIMED + """,
w AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, time) - INTERVAL 1 MINUTE * k AS window_start
      FROM timed, range(0, 5) r(k))
SELECT link, window_start, COUNT(name) AS observations, AVG(speed) AS mean_speed
FROM w, horizon GROUP BY 1, 2 HAVING ANY_VALUE(wm) >= window_start + INTERVAL 5 MINUTE
"""

STREAM_PLATOON_SESSIONS_SQL = _TIMED + """,
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w >= INTERVAL 60 SECOND
                     THEN 1 ELSE 0 END AS brk
      FROM timed WHERE name IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY time)),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY name ORDER BY time, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT name, MIN(time) AS session_start, MAX(time) + INTERVAL 60 SECOND AS session_end,
       COUNT(*) AS positions, COUNT(DISTINCT link) AS links
FROM s, horizon GROUP BY name, sid HAVING MAX(time) + INTERVAL 60 SECOND <= ANY_VALUE(wm)
"""

STREAM_LINK_ALERTS_SQL = _TIMED + """
SELECT t.link, time_bucket(INTERVAL 1 MINUTE, t.time) AS window_start, AVG(t.speed) AS mean_speed,
       ANY_VALUE(l.free_flow_speed) AS free_flow_speed, COUNT(t.speed) AS observations
FROM timed t JOIN road_links l ON l.link = t.link, horizon
GROUP BY 1, 2
HAVING window_start + INTERVAL 1 MINUTE <= ANY_VALUE(wm) AND COUNT(t.speed) >= 3
   AND AVG(t.speed) < 0.3 * ANY_VALUE(l.free_flow_speed)
"""

STREAM_LINK_ENRICHMENT_SQL = "WITH " + DECODED_CTE + """
SELECT d.name, d.dn, d.origin, d.destination, d.time, d.link, d.position, d.spacing, d.speed,
       l.length, l.free_flow_speed, d.position / l.length AS share
FROM decoded d JOIN road_links l ON l.link = d.link
"""

STREAM_ARRIVAL_MONITOR_SQL = "WITH " + DECODED_CTE + """,
h AS (SELECT MAX(timestamp) - INTERVAL 10 SECOND AS wm FROM decoded)
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE name IS NULL AND dn IS NULL AND origin IS NULL AND destination IS NULL
                        AND time IS NULL AND link IS NULL AND position IS NULL AND spacing IS NULL
                        AND speed IS NULL) AS undecodable
FROM decoded, h GROUP BY 1 HAVING window_start + INTERVAL 1 MINUTE <= ANY_VALUE(wm)
"""

STREAM_PLATOON_STATE_SQL = "WITH " + DECODED_CTE + """
SELECT name, r.time, r.link, r.position, r.speed, messages FROM (
  SELECT name, arg_max(struct_pack(time := time, link := link, position := position, speed := speed),
                       (time, position IS NOT NULL, position, timestamp, partition, "offset")) AS r,
         COUNT(*) AS messages
  FROM decoded WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY name)
"""
