"""Replay of the trajectory log into a position topic at a set pace.

The log is sorted and encoded once, into slices of as many ticks as are sent at a time.  Each
is a folder with files of bounded size, one range of ticks after the other.  Spark's rate
source is the clock: it counts log ticks, so many for each interval, and a restart goes on with
the next one.  When it reaches the first tick of a slice, this moves into the topic and appears
there whole.  Its files are dated in their order.  A file stream takes files by age, so it gets
the ticks in order, however many files it takes at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow import schemas, session
from roadflow.operators import replay
from roadflow.sources import files, topic
from roadflow.streaming.runner import topic_stream


class Replay:
    """A running replay.  ``topic`` is the folder it publishes to, ``query`` its clock."""

    def __init__(self, log: DataFrame, folder: str, pace: int, interval: int = 1,
                 start=replay.LOG_START, step: float = schemas.STEP_SECONDS):
        """Start sending the on-grid, on-link rows of ``log``, ``pace`` ticks a second, with a
        slice every ``interval`` seconds.  ``folder`` also keeps what a restart needs."""
        spark = log.sparkSession
        self.topic = f"{folder}/topic"
        files.make_folder(spark, self.topic)
        slices = f"{folder}/slices"
        if not files.exists(spark, slices):
            draft = f"{folder}/drafts/{uuid.uuid4().hex}"
            messages = replay.replay(log, start, step, pace * interval)
            topic.publish(messages.withColumn("key", F.lit(None)), draft, extra=("tick",), folders="slice",
                          options={"maxRecordsPerFile": session.TASK_ROWS})
            files.move(spark, draft, slices)
        waiting = sorted(int(name[6:]) for name in files.names(spark, slices) if name.startswith("slice="))
        self._last = max(waiting, default=-1)
        self._sent = -1
        self._dated = 0

        def publish(ticks: DataFrame, number: int) -> None:
            first, final = ticks.agg(F.min("value"), F.max("value")).first()
            if final is None:
                return
            # A batch that is repeated after a crash finds only what it hasn't sent yet.
            for name in (f"slice={tick}" for tick in waiting if first <= tick <= final):
                if files.exists(spark, f"{slices}/{name}"):
                    now = max(self._dated, int(time.time() * 1000))
                    self._dated = files.age_by_name(spark, f"{slices}/{name}", now)
                    files.move(spark, f"{slices}/{name}", f"{self.topic}/{name}")
            self._sent = final

        clock = spark.readStream.format("rate-micro-batch").options(rowsPerBatch=pace * interval, numPartitions=1).load()
        self.query: StreamingQuery = (
            clock.writeStream.foreachBatch(publish).queryName("replay").option("checkpointLocation", f"{folder}/clock")
            .trigger(processingTime=f"{interval} seconds").start())

    def ended(self) -> bool:
        """Whether the last tick of the log has been sent."""
        return self._sent >= self._last

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """The topic as a consumer reads it, also while the replay is still sending."""
        return topic_stream(spark, self.topic, options={"recursiveFileLookup": "true"} | options)
