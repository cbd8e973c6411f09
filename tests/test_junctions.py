"""Queues at junctions and green times, worked out by hand."""

from roadflow import schemas
from roadflow.operators import junctions


def test_queue_reaches_back_with_the_road_it_stands_on(spark):
    links = spark.createDataFrame([("AB", "A", "B", 100.0, 10.0, 1, 0.2, 0, 0.0, 0.0, 1.0, 1.0)], schemas.ROAD_LINKS)
    # Five vehicles stand on 25 m, so a platoon 25 m from the start fills the link.
    rows = [(0, 25.0, 0.0), (5, 20.0, 1.0), (10, 30.0, 0.0), (15, 5.0, 0.0), (20, 5.0, 3.0), (22.5, 5.0, 0.0)]
    log = spark.createDataFrame([(1, 5, "A", "B", float(t), "AB", x, 1.0, v) for t, x, v in rows], schemas.LOG)
    assert sorted(map(tuple, junctions.spillback_episodes(log, links).collect())) == [
        ("AB", "A", 0.0, 5.0, 10.0, 105.0), ("AB", "A", 15.0, 15.0, 5.0, 120.0)]


def test_green_time_follows_the_busiest_lane(spark):
    links = spark.createDataFrame(
        [(n, n[0], n[1], 100.0, 10.0, lanes, 0.2, group, 0.0, 0.0, 1.0, 1.0)
         for n, lanes, group in (("AX", 1, 0), ("BX", 2, 0), ("CX", 1, 1), ("XA", 1, 0))], schemas.ROAD_LINKS)
    visits = spark.createDataFrame([("AX", 10.0, 6), ("AX", 20.0, None), ("BX", 30.0, 20), ("CX", 40.0, 30), ("AX", 3600.0, 5)],
                                   "link string, entry_t double, dn int")
    assert sorted(map(tuple, junctions.green_split(visits, links).collect())) == [
        ("X", 0, 0, 10.0, 10.0), ("X", 0, 1, 30.0, 30.0), ("X", 1, 0, 5.0, 40.0), ("X", 1, 1, 0.0, 0.0)]
