"""Live travel times: out-of-order positions, and a restart in the middle of a link."""

import os
from datetime import timedelta, timezone

from roadflow.session import timer_state
from roadflow.streaming import consumer
from roadflow.streaming.runner import drain, topic_stream
from roadflow.streaming.travel import link_travel_times
from tests.test_live import T0, _send


def _run(spark, topic, out):
    with timer_state(spark):
        drain(link_travel_times(consumer.decoded(topic_stream(spark, topic))).writeStream.format("parquet"),
              checkpoint=f"{out}/checkpoint", path=f"{out}/table")
    return sorted((r["link"], (r["window_start"].replace(tzinfo=timezone.utc) - T0) / timedelta(minutes=1),
                   r["traversals"], r["mean_travel_time"]) for r in spark.read.parquet(f"{out}/table").collect())


def test_restart_in_the_middle_of_a_link_loses_nothing(spark, scratch):
    topic = scratch + "/topic"
    os.makedirs(topic)
    # Platoon 1 is still on B when the stream stops; its rows are sent out of order and twice.
    _send(spark, topic, [(1, "B", 30, 5.0), (1, "A", 0, 5.0), (1, "A", 20, 5.0), (1, "A", 0, 5.0), (2, "A", 10, 5.0),
                         (1, "B", 60, 5.0), (3, "C", 90, 5.0)])
    assert _run(spark, topic, scratch) == []
    _send(spark, topic, [(1, "C", 100, 5.0), (2, "B", 110, 5.0), (3, "C", 400, 5.0)])
    first = [("A", 0.0, 2, 65.0), ("B", 0.0, 1, 70.0)]
    assert _run(spark, topic, scratch) == first
    # Later positions complete C in the next window; a late one changes nothing.
    _send(spark, topic, [(1, "A", 460, 5.0), (1, "Z", 50, 5.0), (4, "A", 900, 5.0)])
    assert _run(spark, topic, scratch) == sorted([*first, ("C", 5.0, 1, 360.0)])
