"""Answers for every period against a plain count over the same rows."""

from datetime import datetime, timedelta

from roadflow import schemas
from roadflow.operators import periods

DAY = datetime(2026, 5, 4)


def test_longest_route_of_every_period(spark):
    seen = [  # platoon, link, time, position
        (1, "A", "00:00:00", 10.0), (1, "B", "07:00:00", 20.0), (1, "B", "07:00:00", 30.0), (1, "A", "07:10:00", None),
        (1, "B", "09:00:00", 5.0), (1, "C", "09:00:05", None), (1, "A", "23:59:55", 1.0), (1, "D", "24:00:00", 450.0),
        (2, "A", "07:00:00", 30.0), (2, "B", "08:59:55", 30.0), (2, "C", "08:59:55", 30.0), (2, "C", "08:59:55", 30.0),
        (3, "A", "08:00:00", None), (3, "B", "08:30:00", None), (4, None, "08:00:00", 499.0), (None, "A", "08:00:00", 499.0),
        (5, "B", "06:30:00", 20.0), (5, "A", "24:00:00", 450.0), (6, "A", None, 499.0)]
    rows = [(name, link, at and DAY + timedelta(hours=int(at[:2]), minutes=int(at[3:5]), seconds=int(at[6:])), x)
            for name, link, at, x in seen]
    expected = set()
    for day in (DAY - timedelta(days=1), DAY, DAY + timedelta(days=1)):
        for a, b in ((a, b) for b in range(1, 25) for a in range(b)):
            start, end = day + timedelta(hours=a), day + timedelta(hours=b)
            routes = {}
            for name in range(1, 6):
                own = [r for r in rows if r[0] == name and r[1] and r[2] and start <= r[2] <= end]
                known = [(r[2], r[3]) for r in own if r[3] is not None]
                if known:
                    routes[name] = 500 * len({r[1] for r in own}) - (500 - max(known)[1])
            expected |= {(start, end, str(n), d) for n, d in routes.items() if d == max(routes.values())}
    positions = spark.createDataFrame(rows, "name long, link string, time timestamp_ntz, position double")
    positions = positions.withColumn("time", positions.time.cast("timestamp"))
    stats = spark.createDataFrame([], schemas.STORED_LINK_STATS)
    found = periods.answers_for_periods(positions, stats)
    assert {r["question"] for r in found.collect()} == {"longest_route"}
    found = found.select(*(found[c].cast("timestamp_ntz") for c in ("range_start", "range_end")), "answer", "value")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
