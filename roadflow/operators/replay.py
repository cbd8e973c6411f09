"""From trajectory log to position records and position messages.

The replay sends, tick by tick, the on-grid on-link rows of the log as JSON
position messages.  Here it is one lazy plan: filter (pushed to the scan), rename
and rebase time, encode, and a range-partitioned sort on the tick.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.codec import position_json

# Instant that log second 0 stands for: the start of the logged day, UTC.
LOG_START = datetime(2026, 5, 4, 0, 0, 0, tzinfo=timezone.utc)


def not_sentinel(link: Column) -> Column:
    """Keeps on-link rows and null-link rows; drops only the two sentinels."""
    return link.isNull() | ~link.isin(*schemas.SENTINELS)


def on_grid(t: Column, step: float = schemas.STEP_SECONDS) -> Column:
    return (t >= 0) & (F.pmod(t, F.lit(float(step))) == 0)


def tick_slice(log: DataFrame, tick: float) -> DataFrame:
    """All log rows recorded at exactly one log second."""
    return log.where(F.col("t") == F.lit(float(tick)))


def log_head(log: DataFrame, n: int = 20) -> DataFrame:
    """The first n log rows in log-time order (a top-n, planned as TakeOrderedAndProject)."""
    order = [F.col(c).asc_nulls_first() for c in ("t", "name", "link", "x", "v", "s", "dn", "orig", "dest")]
    return log.orderBy(*order).limit(n)


def sort_log(log: DataFrame) -> DataFrame:
    """The log ordered by t, then name (range-partitioned distributed sort)."""
    return log.orderBy(F.col("t").asc_nulls_first(), F.col("name").asc_nulls_first())


def log_time(t: Column, start: datetime = LOG_START) -> Column:
    """Absolute UTC time of a log second: start plus floor(t) whole seconds."""
    return F.timestamp_add("SECOND", F.floor(t).cast("long"), F.lit(start))


def position_columns(start: datetime = LOG_START) -> list[Column]:
    """Log columns renamed to position fields, with log seconds rebased to UTC time."""
    return [F.col("name"), F.col("dn"), F.col("orig").alias("origin"), F.col("dest").alias("destination"),
            log_time(F.col("t"), start).alias("time"), F.col("link"), F.col("x").alias("position"),
            F.col("s").alias("spacing"), F.col("v").alias("speed")]


def to_positions(log: DataFrame, start: datetime = LOG_START) -> DataFrame:
    """Non-sentinel log rows as position records with absolute time."""
    return log.where(not_sentinel(F.col("link"))).select(*position_columns(start))


def encode_messages(log: DataFrame, start: datetime = LOG_START) -> DataFrame:
    """Unkeyed JSON position messages, one per non-sentinel log row."""
    pos = to_positions(log, start)
    return pos.select(F.lit(None).cast("binary").alias("key"), position_json().alias("value"))


def replay(log: DataFrame, start: datetime = LOG_START, step: float = schemas.STEP_SECONDS,
           slice_ticks: int | None = None) -> DataFrame:
    """Messages in sending order: on-grid, non-sentinel rows, ordered by tick.

    ``slice_ticks`` adds the column ``slice``: so many ticks belong to one, named by the
    number of the first."""
    rows = log.where(on_grid(F.col("t"), step) & not_sentinel(F.col("link")))
    sent = rows.select(F.col("t").alias("tick"), *position_columns(start))
    slices = []
    if slice_ticks is not None:
        number = F.round(F.col("tick") / step).cast("long")
        sent, slices = sent.withColumn("slice", number - number % slice_ticks), ["slice"]
    # Order within a tick is free; sorting by the platoon too lets the range partitioner
    # split a crowded tick over several tasks.  It looks at all rows before it deals them, so
    # messages are encoded afterwards.
    return sent.orderBy(*slices, "tick", "name", "position").select("tick", position_json().alias("value"), *slices)


def idle_cutoff(log: DataFrame, step: float = schemas.STEP_SECONDS, max_idle: int = 5) -> DataFrame:
    """Rows the replay sends before it stops at the (max_idle + 1)-th empty tick in a row.

    A non-empty tick is a cut when none of the max_idle + 1 ticks before it is
    non-empty (a virtual tick at -step precedes the first).  Found with a semi-join of
    each tick's predecessors, so no global window orders the ticks in one task.
    """
    grid = log.where(on_grid(F.col("t"), step))
    ticks = grid.select(F.col("t").alias("tick")).distinct()
    virtual = log.sparkSession.range(1).select(F.lit(-float(step)).alias("tick"))
    known = ticks.unionByName(virtual)
    preds = (ticks.select("tick", F.explode(F.sequence(F.lit(1), F.lit(max_idle + 1))).alias("_k"))
             .select("tick", (F.col("tick") - F.col("_k") * F.lit(float(step))).alias("prev")))
    covered = preds.join(known.select(F.col("tick").alias("prev")), "prev", "left_semi").select("tick")
    cut = ticks.join(covered, "tick", "left_anti").agg(F.min("tick").alias("_cut"))
    kept = grid.where(not_sentinel(F.col("link")))
    # The cut is a single row: broadcast of proven size.
    return (kept.join(F.broadcast(cut), F.col("_cut").isNull() | (F.col("t") < F.col("_cut")))
            .drop("_cut"))


def log_link_stats(log: DataFrame, start: datetime = LOG_START, step: float = schemas.STEP_SECONDS) -> DataFrame:
    """Per (link, time) statistics over exactly the rows the replay sends."""
    rows = log.where(on_grid(F.col("t"), step) & not_sentinel(F.col("link")))
    return (rows.groupBy("link", log_time(F.col("t"), start).alias("time"))
            .agg(F.count("name").alias("vcount"), F.avg("v").alias("vspeed")))


# Expected-result SQL (DuckDB dialect) for the log jobs, used by the tests.
_NOT_SENTINEL = "(link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end'))"

TICK_SLICE_SQL = "SELECT * FROM trajectory_log WHERE t = 28800"

LOG_HEAD_SQL = """
SELECT * FROM trajectory_log
ORDER BY t NULLS FIRST, name NULLS FIRST, link NULLS FIRST, x NULLS FIRST, v NULLS FIRST, s NULLS FIRST,
         dn NULLS FIRST, orig NULLS FIRST, dest NULLS FIRST
LIMIT 20
"""

LOG_ROWS_SQL = "SELECT * FROM trajectory_log"

LOG_TO_POSITIONS_SQL = f"""
SELECT name, dn, orig AS origin, dest AS destination,
       TIMESTAMPTZ '2026-05-04 00:00:00+00' + to_seconds(CAST(floor(t) AS BIGINT)) AS time,
       link, x AS position, s AS spacing, v AS speed
FROM trajectory_log WHERE {_NOT_SENTINEL}
"""

LOG_LINK_STATS_SQL = f"""
SELECT link, TIMESTAMPTZ '2026-05-04 00:00:00+00' + to_seconds(CAST(floor(t) AS BIGINT)) AS time,
       COUNT(name) AS vcount, AVG(v) AS vspeed
FROM trajectory_log WHERE t >= 0 AND t % 5 = 0 AND {_NOT_SENTINEL} GROUP BY 1, 2
"""

REPLAY_IDLE_CUTOFF_SQL = f"""
WITH grid AS (SELECT * FROM trajectory_log WHERE t >= 0 AND t % 5 = 0),
ticks AS (SELECT t, COALESCE(lag(t) OVER (ORDER BY t), -5) AS prev FROM (SELECT DISTINCT t FROM grid)),
cut AS (SELECT MIN(t) AS c FROM ticks WHERE t - prev > 30)
SELECT grid.* FROM grid, cut WHERE (cut.c IS NULL OR grid.t < cut.c) AND {_NOT_SENTINEL}
"""
