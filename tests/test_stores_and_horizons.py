"""Upserts of several inputs, strict message decoding and stream horizons."""

import os

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.codec import decode_messages
from roadflow.operators.quality import split_messages
from roadflow.plans import stores
from roadflow.sources import keyed
from roadflow.streaming import consumer
from roadflow.streaming.runner import drain


def _positions(spark, folder, rows):
    """A made-up position store with (name, second) rows."""
    df = spark.createDataFrame([(f"{i:024x}", n, s) for i, (n, s) in enumerate(rows)], "_id string, name long, s int")
    df = df.select("_id", "name", F.lit(5).alias("dn"), F.lit("A").alias("origin"), F.lit("B").alias("destination"),
                   F.timestamp_seconds(F.col("s") + 1_700_000_000).alias("time"), F.lit("AB").alias("link"),
                   *(F.lit(1.0).alias(c) for c in ("position", "spacing", "speed")))
    df.write.mode("overwrite").parquet(f"{folder}/stored_positions.parquet")
    return folder


def test_upserts_keep_every_input_once(spark, scratch):
    first = _positions(spark, scratch + "/a", [(1, 0), (1, 5), (None, 5)])
    second = _positions(spark, scratch + "/b", [(1, 10), (2, 0), (3, None)])
    target = scratch + "/positions"
    for folder in (first, second, second, first):
        merged = stores.dedupe_stored_positions(spark, folder, target)
    assert {(r["name"], r["time"].second) for r in merged.collect()} == {(1, 20), (1, 25), (1, 30), (2, 20)}
    aside = keyed.read_batches(spark, target + "-set-aside", schemas.STORED_POSITION)
    assert aside.count() == 2
    for folder in (first, second, second, first):
        state = stores.platoon_latest_state(spark, folder, scratch + "/state")
    assert {r["name"]: r["observations"] for r in state.collect()}[1] == 3


def test_only_a_missing_table_reads_as_empty(spark, scratch):
    assert keyed.read_batches(spark, scratch + "/none", schemas.LINK_STATS).count() == 0
    os.makedirs(scratch + "/bad")
    with open(scratch + "/bad/x.parquet", "w") as f:
        f.write("no table")
    with pytest.raises(Exception):
        keyed.read_batches(spark, scratch + "/bad", schemas.LINK_STATS).count()


# Deliberately malformed messages, made up for the test, with the name that decoding finds.
MESSAGES = [
    ('{"name":1,"speed":2.5}', 1, 2.5, False),
    ('{"name":1,"speed":"NaN"}', 1, None, False),
    ("{'name':1}", None, None, True),
    ('{"name":1} junk', None, None, True),
    ('{"name":1}{"name":2}', None, None, True),
    ('{"name":1},{"name":2}', None, None, True),
    ("17", None, None, True),
    ("", None, None, True),
]


def test_only_single_json_objects_decode(spark):
    rows = [(bytes(text, "utf-8"), 0, i) for i, (text, *_) in enumerate(MESSAGES)]
    topic = spark.createDataFrame(rows, "value binary, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(0)))
    found = {r["offset"]: (r["name"], r["speed"]) for r in decode_messages(topic, "offset").collect()}
    assert found == {i: (name, speed) for i, (_, name, speed, _) in enumerate(MESSAGES)}
    reasons = {r["offset"]: r["reason"] == "not_json" for r in split_messages(topic).collect()}
    assert reasons == {i: bad for i, (*_, bad) in enumerate(MESSAGES)}


def _stream(spark, folder, last):
    """Four slow sightings of platoon 1, then one later position that only moves the time on."""
    rows = [(1, "L", s, 1.0) for s in (0, 5, 10, 15)] + [last]
    df = spark.createDataFrame(rows, "name long, link string, s int, speed double").select(
        "name", "link", F.timestamp_seconds("s").alias("time"), "speed")
    df.coalesce(1).write.parquet(folder)
    return spark.readStream.schema(df.schema).parquet(folder)


@pytest.mark.parametrize("last", [(2, "unknown", 600, 1.0), (2, None, 600, 1.0), (None, "L", 600, 1.0)])
def test_every_position_moves_the_horizon(spark, scratch, last):
    stream = _stream(spark, scratch + "/topic", last)
    links = spark.createDataFrame([("L", 20.0)], "link string, free_flow_speed double")
    for name, df in (("alerts", consumer.link_alerts(stream, links)), ("sessions", consumer.platoon_sessions(stream))):
        drain(df.writeStream.format("parquet").outputMode("append"),
              checkpoint=f"{scratch}/{name}-checkpoint", path=f"{scratch}/{name}")
        assert spark.read.schema(df.schema).parquet(f"{scratch}/{name}").count() == 1, name
