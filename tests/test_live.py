"""The live consumer: stop and resume, failures, questions over its stores, paced replay."""

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadflow import schemas, session
from roadflow.operators import rangeq
from roadflow.sources import files, segments
from roadflow.streaming import live, pacing
from roadflow.streaming.pacing import Replay
from roadflow.streaming.runner import topic_stream

T0 = datetime(2026, 5, 4, 7, tzinfo=timezone.utc)


def _send(spark, folder, rows):
    """Publish made-up positions (platoon, link, second, speed)."""
    values = [(json.dumps({"name": name, "dn": 5, "link": link, "position": 100.0, "speed": speed,
                           "time": (T0 + timedelta(seconds=s)).strftime("%d/%m/%Y %H:%M:%S")}).encode(),)
              for name, link, s, speed in rows]
    spark.createDataFrame(values, "value binary").coalesce(1).write.mode("append").parquet(folder)


def _stats(spark, store):
    return sorted((r["link"], int((r["time"].replace(tzinfo=timezone.utc) - T0).total_seconds()), r["vcount"], r["vspeed"])
                  for r in segments.read(spark, f"{store}/{live.STATS}").collect())


def test_consumer_stops_resumes_and_answers(spark, scratch):
    topic, store = scratch + "/topic", scratch + "/store"
    os.makedirs(topic)
    live.create_stores(spark, store)
    assert segments.read(spark, f"{store}/{live.STATS}").columns == schemas.LINK_STATS_COLUMNS
    stream = topic_stream(spark, topic)

    # It reads what arrives while it runs, until the stop file is there.
    queries = live.start(spark, stream, store)
    _send(spark, topic, [(1, "A", 0, 10.0), (2, "A", 0, 20.0), (1, "B", 5, 8.0)])
    live.all_read(queries)()
    _send(spark, topic, [(1, "B", 10, 6.0), (1, "C", 20, 5.0)])
    live.all_read(queries)()
    files.write_text(spark, f"{scratch}/stop", "")
    live.run_until(queries, lambda: files.exists(spark, f"{scratch}/stop"))
    assert not any(q.isActive for q in queries)
    first = [("A", 0, 2, 15.0), ("B", 5, 1, 8.0), ("B", 10, 1, 6.0)]
    assert _stats(spark, store) == first

    # What arrived in between is read after a restart; nothing repeats.
    _send(spark, topic, [(2, "A", 40, 30.0), (3, "A", 1, 99.0)])
    queries = live.start(spark, stream, store)
    live.run_until(queries, live.all_read(queries))
    assert _stats(spark, store) == first + [("C", 20, 1, 5.0)]
    raw = segments.read(spark, f"{store}/{live.RAW}")
    assert raw.count() == 7 and raw.columns == schemas.POSITION_COLUMNS
    answers = rangeq.traffic_answers(raw, segments.read(spark, f"{store}/{live.STATS}"),
                                     "2026-05-04 07:00:00", "2026-05-04 08:00:00")
    assert sorted(map(tuple, answers.collect())) == [
        ("fastest_link", "A", 15.0), ("least_used_link", "C", 1.0), ("longest_route", "1", 1100.0)]


def test_one_failing_query_stops_the_others(spark, scratch):
    topic = scratch + "/topic"
    _send(spark, topic, [(1, "A", 0, 10.0)])
    stream = topic_stream(spark, topic)

    def fail(batch, number):
        raise ValueError("the sink is full")

    good = live.start(spark, stream, scratch + "/store")
    bad = stream.writeStream.foreachBatch(fail).option("checkpointLocation", scratch + "/bad").start()
    with pytest.raises(RuntimeError, match="the sink is full"):
        live.run_until([*good, bad], lambda: False)
    assert not any(q.isActive for q in good)


def test_segment_table_stays_small_and_whole(spark, scratch):
    path = scratch + "/table"
    segments.create(spark, path, schemas.LINK_STATS)
    expected, sizes, early = [], [], None
    for batch in range(30):
        rows = [(f"L{batch}", T0 + timedelta(seconds=i), i, None) for i in range(batch % 7)]
        expected += [r[:3] for r in rows]
        for _ in range(1 + batch % 2):  # every other batch is delivered twice
            segments.append(spark.createDataFrame(rows, schemas.LINK_STATS), path, "w", batch)
        if batch == 8:
            early, before = segments.read(spark, path), len(expected)
        sizes.append(len(segments._newest(spark, path)[1].segments))
    got = segments.read(spark, path).collect()
    assert sorted((r["link"], r["vcount"]) for r in got) == sorted((r[0], r[2]) for r in expected)
    assert max(sizes) <= segments.MOST_SEGMENTS
    # A reader that started before later appends and merges still has its own version.
    assert early.count() == before < len(expected)
    segments.create(spark, path, schemas.LINK_STATS)
    assert segments.read(spark, path).count() == len(expected)
    segments.append(spark.createDataFrame([("M", T0, 1, 1.0)], schemas.LINK_STATS), path, "another", 0)
    assert segments.read(spark, path).count() == len(expected) + 1


def test_paced_replay_sends_slices_in_tick_order(spark, scratch):
    ticks = [0, 0, 5, 15, 20, 20, 35, 60]
    rows = [(i, 5, "X", "Y", float(t), "A", 1.0, 1.0, 1.0) for i, t in enumerate(ticks)]
    rows += [(9, 5, "X", "Y", 7.5, "A", 1.0, 1.0, 1.0), (9, 5, "X", "Y", 5.0, schemas.WAITING, -1.0, -1.0, -1.0)]
    log = spark.createDataFrame(rows, schemas.LOG).repartition(4)
    begun = time.time()
    sender = Replay(log, scratch, pace=3)
    live.run_until([sender.query], sender.ended, every=0.1)
    assert time.time() - begun >= 3  # thirteen ticks at three a second
    seen = []

    def note(batch, number):
        seen.append(sorted(r["time"] for r in batch.select(F.get_json_object(F.col("value").cast("string"), "$.time").alias("time")).collect()))

    reader = (sender.stream(spark, maxFilesPerTrigger="1").writeStream.foreachBatch(note)
              .option("checkpointLocation", scratch + "/reader").trigger(availableNow=True).start())
    reader.awaitTermination()
    seconds = [[int(t[-5:-3]) * 60 + int(t[-2:]) for t in batch] for batch in seen if batch]
    assert seconds == [[0, 0, 5], [15, 20, 20], [35], [60]]


def test_large_slices_are_sent_in_several_files_in_tick_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    log = spark.createDataFrame([(i, 5, "X", "Y", 5.0 * (i % 12), "A", 1.0, 1.0, 1.0) for i in range(60)], schemas.LOG)
    sender = Replay(log.repartition(4), scratch, pace=12)
    live.run_until([sender.query], sender.ended, every=0.1)
    seen = []
    reader = (sender.stream(spark, maxFilesPerTrigger="1").writeStream
              .foreachBatch(lambda batch, _: seen.append([json.loads(r["value"])["time"] for r in batch.collect()]))
              .option("checkpointLocation", scratch + "/reader").trigger(availableNow=True).start())
    reader.awaitTermination()
    seen = [batch for batch in seen if batch]
    assert len(seen) > 3 and max(map(len, seen)) < 30
    assert sum(seen, []) == sorted(sum(seen, [])) and len(sum(seen, [])) == 60


def _sent(spark, sender, scratch):
    """The topic's message times, one file after the other."""
    seen = []
    reader = (sender.stream(spark, maxFilesPerTrigger="1").writeStream
              .foreachBatch(lambda batch, _: seen.extend(json.loads(r["value"])["time"] for r in batch.collect()))
              .option("checkpointLocation", scratch + "/reader").trigger(availableNow=True).start())
    reader.awaitTermination()
    return seen


def test_replay_writes_each_message_once(spark, scratch, monkeypatch):
    written, publish = [], pacing.topic.publish
    monkeypatch.setattr(pacing.topic, "publish", lambda *args, **more: written.append(publish(*args, **more)))
    log = spark.createDataFrame([(i, 5, "X", "Y", 5.0 * i, "A", 1.0, 1.0, 1.0) for i in range(9)], schemas.LOG)
    sender = Replay(log, scratch, pace=3)
    live.run_until([sender.query], sender.ended, every=0.1)
    assert len(written) == 1 and len(_sent(spark, sender, scratch)) == 9


def test_replay_goes_on_at_another_pace(spark, scratch):
    rows = [(i or None, 5, "X", "Y", 5.0 * (i // 2), None, None, 1.0, 1.0) for i in range(80)]
    log = spark.createDataFrame(rows, schemas.LOG).repartition(4)
    sender = Replay(log, scratch, pace=4)
    live.run_until([sender.query], lambda: sender._sent >= 0, every=0.05)
    assert not sender.ended()
    sender = Replay(log, scratch, pace=7)
    live.run_until([sender.query], sender.ended, every=0.1)
    sent = _sent(spark, sender, scratch)
    assert len(sent) == 80 and sent == sorted(sent)


def test_replay_of_an_empty_log_ends(spark, scratch):
    sender = Replay(spark.createDataFrame([], schemas.LOG), scratch, pace=4)
    live.run_until([sender.query], sender.ended, every=0.1)
    assert not _sent(spark, sender, scratch)


def test_messages_without_a_time_leave_the_statistics_alone(spark, scratch):
    topic, store = scratch + "/topic", scratch + "/store"
    made_up = [None, "no message", '{"name": 1, "link": "A", "speed": 9.0}', '{"name": 1, "link": "A", "time": "31/02/2026 07:00:00"}']
    spark.createDataFrame([(m and m.encode(),) for m in made_up], "value binary").write.parquet(topic)
    _send(spark, topic, [(1, "A", 0, 10.0), (1, "A", 60, 10.0)])
    queries = live.start(spark, topic_stream(spark, topic), store)
    live.run_until(queries, live.all_read(queries))
    assert _stats(spark, store) == [("A", 0, 1, 10.0)]
    assert segments.read(spark, f"{store}/{live.RAW}").count() == 6
