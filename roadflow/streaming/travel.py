"""Live travel times: how long platoons take to drive through each link.

A platoon drives through a link from its first position there to its first position on the
next one.  Positions arrive out of order, so each platoon keeps those that the watermark has
not passed yet, and a timer at the earliest of them.  When the watermark passes, they are
taken in order of time (then link) and the links that they complete are sent on.  Between
micro-batches a platoon's state is its current link and the few positions still waiting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from roadflow import schemas
from roadflow.operators.messages import DECODED_CTE

TRAVERSALS = "link string, exit timestamp, travel_time double"


class Traversals(StatefulProcessor):
    """Times are microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._waiting = handle.getListState("waiting", "at bigint, link string")
        self._current = handle.getValueState("current", "link string, since bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = {pair for part in rows for pair in zip(part["at"].tolist(), part["link"].tolist())}
        self._waiting.appendList(sorted(new))
        self._handle.registerTimer(min(new)[0] // 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = sorted(set(self._waiting.get()))
        later = [pair for pair in waiting if pair[0] > passed]
        link, since = self._current.get() if self._current.exists() else (None, None)
        done = []
        for at, where in waiting[:len(waiting) - len(later)]:
            if where != link:
                if link is not None:
                    done.append((link, at, (at - since) / 1e6))
                link, since = where, at
        if link is not None:
            self._current.update((link, since))
        if later:
            self._waiting.put(later)
            self._handle.registerTimer(later[0][0] // 1000)
        else:
            self._waiting.clear()
        if done:
            out = pd.DataFrame(done, columns=["link", "exit", "travel_time"])
            out["exit"] = pd.to_datetime(out["exit"], unit="us", utc=True)
            yield out

    def close(self) -> None:
        pass


def link_travel_times(positions: DataFrame, width: str = "5 minutes",
                      delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Per link and window of the exit time, traversals and their mean time in seconds.

    Needs Spark's RocksDB state store (:func:`roadflow.session.timer_state`)."""
    # Positions without a platoon or link move the watermark too: one condition that names the
    # time stays behind it.
    usable = F.when(F.col("time").isNotNull(), F.col("name").isNotNull() & F.col("link").isNotNull()).otherwise(False)
    rows = (positions.withWatermark("time", delay).where(usable)
            .select("name", "time", F.unix_micros("time").alias("at"), "link"))
    done = rows.groupBy("name").transformWithStateInPandas(
        Traversals(), TRAVERSALS, outputMode="Append", timeMode="EventTime", eventTimeColumnName="exit")
    return (done.groupBy("link", F.window("exit", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("traversals"), F.avg("travel_time").alias("mean_travel_time"))
            .select("link", F.col("w.start").alias("window_start"), "traversals", "mean_travel_time"))


# Expected-result SQL (DuckDB dialect) once the whole topic has been read.
STREAM_LINK_TRAVEL_TIMES_SQL = "WITH " + DECODED_CTE + """,
seen AS (SELECT DISTINCT name, time, link FROM decoded WHERE name IS NOT NULL AND time IS NOT NULL AND link IS NOT NULL),
changes AS (
  SELECT name, link, time FROM seen
  QUALIFY lag(link) OVER (PARTITION BY name ORDER BY time, link) IS DISTINCT FROM link),
driven AS (
  SELECT link, time, lead(time) OVER (PARTITION BY name ORDER BY time, link) AS exit FROM changes)
SELECT link, time_bucket(INTERVAL 5 MINUTE, exit) AS window_start, COUNT(*) AS traversals,
       AVG(epoch_us(exit) - epoch_us(time)) / 1e6 AS mean_travel_time
FROM driven WHERE exit IS NOT NULL GROUP BY 1, 2
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT MAX(time) FROM decoded) - INTERVAL 10 SECOND
"""
