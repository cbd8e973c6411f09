"""Hand-checked cases: a tiny replayed log, message decoding and the range questions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.bounds import BoundError
from roadflow.operators import rangeq, replay, stores

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# A made-up log of five platoons, small enough to check by hand.
GOLDEN_LOG = [
    (0, 5, "N1", "S1", 0.0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
    (0, 5, "N1", "S1", 5.0, "N1I1", 480.0, -1.0, 10.0),
    (0, 5, "N1", "S1", 10.0, "I1S1", 30.0, -1.0, 18.0),
    (0, 5, "N1", "S1", 15.0, "I1S1", 120.0, -1.0, 18.0),
    (0, 5, "N1", "S1", 20.0, "trip_end", -1.0, -1.0, -1.0),
    (1, 5, "N1", "W1", 5.0, "N1I1", 450.0, 30.0, 10.0),
    (1, 5, "N1", "W1", 10.0, "I1W1", 40.0, -1.0, 16.0),
    (1, 5, "N1", "W1", 15.0, "I1W1", 120.0, -1.0, 16.0),
    (2, 5, "N1", "S1", 5.0, "N1I1", 300.0, 150.0, 10.0),
    (2, 5, "N1", "S1", 10.0, "N1I1", 450.0, -1.0, 30.0),
    (3, 5, "E1", "W1", 12.0, "E1I4", 100.0, -1.0, 50.0),
    (4, 5, "S2", "N2", 55.0, "S2I2", 100.0, -1.0, 25.0),
]


def at(seconds):
    return f"2024-01-01 00:00:{seconds:02d}"


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(GOLDEN_LOG, schemas.LOG)


@pytest.fixture()
def positions(log):
    return replay.to_positions(replay.idle_cutoff(log, 5, 5), START)


@pytest.fixture()
def stats(positions):
    return stores.batch_link_stats(positions)


def test_replay_sends_on_grid_on_link_rows_before_the_gap(positions):
    rows = positions.collect()
    assert len(rows) == 8
    assert {r["name"] for r in rows} == {0, 1, 2}


def test_replay_keeps_a_tick_exactly_thirty_seconds_after(spark):
    moved = [r if r[0] != 4 else r[:4] + (50.0,) + r[5:] for r in GOLDEN_LOG]
    rows = replay.idle_cutoff(spark.createDataFrame(moved, schemas.LOG), 5, 5).collect()
    assert len(rows) == 9


def test_link_stats_count_platoons_not_vehicles(stats):
    got = {(r["link"], r["time"].second, r["vcount"], r["vspeed"]) for r in stats.collect()}
    assert got == {("N1I1", 5, 3, 10.0), ("N1I1", 10, 1, 30.0), ("I1S1", 10, 1, 18.0),
                   ("I1S1", 15, 1, 18.0), ("I1W1", 10, 1, 16.0), ("I1W1", 15, 1, 16.0)}


def test_least_used_links_returns_every_tie(stats):
    got = {(r["link"], r["vehicle_count"]) for r in rangeq.least_used_links(stats, at(5), at(15)).collect()}
    assert got == {("I1S1", 2), ("I1W1", 2)}


def test_fastest_link_is_a_mean_of_instant_means(stats):
    got = [(r["link"], r["avg_speed"]) for r in rangeq.fastest_links(stats, at(5), at(15)).collect()]
    assert got == [("N1I1", 20.0)]


def test_longest_routes_use_the_latest_position(positions):
    got = {(r["vehicle_id"], r["total_distance"]) for r in rangeq.longest_routes(positions, at(5), at(15)).collect()}
    assert got == {(0, 620.0), (1, 620.0)}


def test_bounds_are_inclusive(positions):
    got = [(r["vehicle_id"], r["total_distance"]) for r in rangeq.longest_routes(positions, at(10), at(10)).collect()]
    assert got == [(2, 450.0)]


@pytest.mark.parametrize("lo,hi", [(15, 5), ("2024-01-01 00:01:40", "2024-01-01 00:03:20")])
def test_empty_or_reversed_ranges_give_no_rows(positions, stats, lo, hi):
    lo = at(lo) if isinstance(lo, int) else lo
    hi = at(hi) if isinstance(hi, int) else hi
    assert rangeq.least_used_links(stats, lo, hi).count() == 0
    assert rangeq.fastest_links(stats, lo, hi).count() == 0
    assert rangeq.longest_routes(positions, lo, hi).count() == 0


@pytest.mark.parametrize("bad", ["2026-5-4 07:00:00", "2026-02-31 00:00:00", "2026-05-04T07:00:00", "", None])
def test_malformed_bounds_are_rejected(stats, bad):
    with pytest.raises(BoundError):
        rangeq.check_bounds(bad, at(5))


def test_route_distance_with_real_lengths_equals_fixed_length_at_500(spark, positions):
    links = spark.createDataFrame([(name, 500.0) for name in ("N1I1", "I1S1", "I1W1")], "link string, length double")
    a = {r["vehicle_id"]: r["total_distance"] for r in rangeq.route_distances(positions, at(0), at(59)).collect()}
    b = {r["vehicle_id"]: r["total_distance"]
         for r in rangeq.route_distances_by_length(positions, links, at(0), at(59)).collect()}
    assert a == b


# Made-up position messages: well formed, wrongly typed, impossible date, missing field, not JSON.
MESSAGES = [
    '{"name":7,"dn":5,"origin":"N1","destination":"S1","time":"02/03/2024 00:00:05","link":"N1I1",'
    '"position":10.0,"spacing":-1.0,"speed":30.0}',
    '{"name":"7","time":"02/03/2024 00:00:05","link":"N1I1","speed":10}',
    '{"name":8,"time":"31/02/2024 00:00:05","link":"N1I1","speed":5.0}',
    '{"name":9,"time":"02/03/2024 00:00:05","link":"N1I1","extra":1}',
    "not json",
]


def test_decoding_tolerates_bad_messages(spark):
    from roadflow.functions.codec import decode_messages
    msgs = spark.createDataFrame([(m.encode(),) for m in MESSAGES], "value binary")
    rows = decode_messages(msgs).collect()
    assert rows[0]["name"] == 7 and rows[0]["time"] == datetime(2024, 3, 2, 0, 0, 5)
    assert rows[1]["name"] is None and rows[1]["speed"] == 10.0
    assert rows[2]["time"] is None and rows[2]["name"] == 8
    assert rows[3]["speed"] is None and rows[3]["name"] == 9
    assert all(v is None for v in rows[4].asDict().values())
    stats = stores.batch_link_stats(decode_messages(msgs)).collect()
    assert [(r["link"], r["vcount"], r["vspeed"]) for r in stats] == [("N1I1", 2, 20.0)]


def test_encoding_then_decoding_gives_the_positions_back(log):
    from roadflow.functions.codec import decode_messages
    encoded = replay.encode_messages(log, START).withColumn("value", F.col("value").cast("binary"))
    back = {tuple(r) for r in decode_messages(encoded).collect()}
    want = {tuple(r) for r in replay.to_positions(log, START).collect()}
    assert back == want
