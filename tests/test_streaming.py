"""Watermark, late data and restart behaviour of the streaming statistics."""

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadflow.functions.ordering import prefix_max_before, range_ordered, with_global_index
from roadflow.streaming import consumer, lateness
from roadflow.streaming.runner import drain, topic_stream

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _message(seconds):
    # A made-up position on one link; None gives a message without a time.
    if seconds is None:
        return b'{"name":1,"link":"L"}'
    t = (T0 + timedelta(seconds=seconds)).strftime("%d/%m/%Y %H:%M:%S")
    return ('{"name":1,"dn":5,"link":"L","time":"%s","speed":10.0}' % t).encode()


def _write_batch(folder, index, times, offset0):
    n = len(times)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([_message(s) for s in times], pa.binary()),
        "topic": pa.array(["positions"] * n),
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(offset0, offset0 + n), pa.int64()),
        "timestamp": pa.array([T0] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def _run(spark, source, out):
    stream = topic_stream(spark, source, options={"maxFilesPerTrigger": "1"})
    stats = consumer.link_stats(consumer.decoded(stream))
    drain(stats.writeStream.format("parquet").outputMode("append"),
          checkpoint=out + "/_checkpoint", path=out + "/table")
    rows = spark.read.parquet(out + "/table").collect()
    return sorted((int((r["time"].replace(tzinfo=timezone.utc) - T0).total_seconds()), r["vcount"]) for r in rows)


def test_watermark_late_rows_and_restart(spark, scratch):
    source, out = scratch + "/topic", scratch + "/out"
    os.makedirs(source)
    batches = [[0, 0, 5], [10, 15], [5, 20], [0, 15, 25]]
    offset = 0
    for i, times in enumerate(batches):
        _write_batch(source, i, times, offset)
        offset += len(times)
    # The second 5 still counts; the late 0 is dropped; 20 and 25 stay open.
    assert _run(spark, source, out) == [(0, 2), (5, 2), (10, 1), (15, 2)]
    _write_batch(source, 10, [None, 40], offset)
    # After a restart on the same checkpoint nothing repeats and 40 stays open.
    assert _run(spark, source, out) == [(0, 2), (5, 2), (10, 1), (15, 2), (20, 1), (25, 1)]


def test_prefix_max_matches_a_running_maximum(spark):
    values = [3, None, 7, 1, None, 9, 2, 8, 8, 4, None, 1, 12, 0, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long").repartition(5)
    tagged = range_ordered(df, ["k"])
    for lag in (1, 2):
        got = {r["k"]: r["m"] for r in prefix_max_before(tagged, "v", lag, "m").collect()}
        for i in range(len(values)):
            seen = [v for v in values[: max(i - lag + 1, 0)] if v is not None]
            assert got[i] == (max(seen) if seen else None), (lag, i)
    index = {r["k"]: r["row_index"] for r in with_global_index(tagged).collect()}
    assert index == {i: i for i in range(len(values))}


def test_late_audit_against_a_message_by_message_replay(spark, scratch):
    times = [0, 30, 12, 40, 45, 20, None, 50, 39, 60, 61, 5]
    rows = [(None, _message(s), "positions", p, o, T0 + timedelta(seconds=i), 0)
            for i, (s, p, o) in enumerate((s, i % 2, i) for i, s in enumerate(times))]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")
    audited = lateness.with_watermark_seen(msgs)
    late = {r["offset"] for r in lateness.late_messages(audited).collect()}
    expected = set()
    for i, s in enumerate(times):
        before = [x for x in times[: max(i - 1, 0)] if x is not None]
        if s is not None and before and s <= max(before) - 10:
            expected.add(i)
    assert late == expected
    assert audited.where(F.col("late")).count() == len(expected)


def test_consumer_writes_all_three_sinks(spark, data_root, scratch):
    from roadflow.plans import streams
    d = f"{data_root}/sf0.001"
    stats = streams.traffic_stream_consumer(spark, d, out_dir=scratch + "/c", show_batches=True)
    raw = spark.read.parquet(scratch + "/c/raw_positions")
    assert "event_date" in raw.columns
    results = spark.read.parquet(scratch + "/c/results_topic")
    assert raw.count() == spark.read.parquet(f"{d}/position_messages.parquet").count()
    assert results.count() == stats.count() > 0


def test_queries_on_a_fresh_store_return_empty_results(spark, scratch):
    from roadflow import schemas
    from roadflow.operators import rangeq
    from roadflow.sources.topic import ensure_table
    stats = ensure_table(spark, scratch + "/stats", schemas.STORED_LINK_STATS)
    positions = ensure_table(spark, scratch + "/positions", schemas.STORED_POSITION)
    ensure_table(spark, scratch + "/stats", schemas.STORED_LINK_STATS)
    lo, hi = "2026-05-04 00:00:00", "2026-05-05 00:00:00"
    assert rangeq.least_used_links(stats, lo, hi).collect() == []
    assert rangeq.fastest_links(stats, lo, hi).columns == ["link", "avg_speed"]
    assert rangeq.longest_routes(positions, lo, hi).collect() == []


def test_stream_over_the_replayed_log_equals_its_batch_twin(spark, data_root, scratch):
    from roadflow.plans import logs
    d = f"{data_root}/sf0.001"
    logs.replay_positions(spark, d, out_dir=scratch + "/topic")
    stream = topic_stream(spark, scratch + "/topic")
    stats = consumer.link_stats(consumer.decoded(stream))
    drain(stats.writeStream.format("parquet").outputMode("append"),
          checkpoint=scratch + "/ck", path=scratch + "/stats")
    streamed = {tuple(r) for r in spark.read.parquet(scratch + "/stats").collect()}
    batch = logs.log_link_stats(spark, d)
    latest = batch.agg(F.max("time")).first()[0]
    closed = {tuple(r) for r in batch.where(F.col("time") <= latest - timedelta(seconds=10)).collect()}
    assert streamed == closed and streamed


def test_a_replayed_micro_batch_leaves_the_keyed_table_unchanged(spark, scratch):
    from roadflow import schemas
    from roadflow.plans.streams import latest_per_key
    from roadflow.sources import keyed
    T = datetime(2026, 5, 4)
    first = spark.createDataFrame([("A", T, 2, 5.0), ("B", T, 1, None)], schemas.LINK_STATS)
    second = spark.createDataFrame([("A", T + timedelta(seconds=5), 3, 4.0)], schemas.LINK_STATS)
    path = scratch + "/stats"
    keyed.write_batch(first, path, 0)
    keyed.write_batch(second, path, 1)
    before = sorted(map(tuple, latest_per_key(keyed.read_batches(spark, path, schemas.LINK_STATS),
                                              ["link", "time"]).collect()))
    keyed.write_batch(second, path, 1)
    after = sorted(map(tuple, latest_per_key(keyed.read_batches(spark, path, schemas.LINK_STATS),
                                             ["link", "time"]).collect()))
    assert before == after and len(after) == 3
