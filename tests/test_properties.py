"""Property checks on generated inputs: ties, ordering helpers, codecs and count laws."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.codec import decode_messages
from roadflow.functions.extremes import keep_extreme
from roadflow.functions.ordering import prefix_max_before, range_ordered, with_global_index
from roadflow.operators import replay, stores

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.lists(st.tuples(st.sampled_from("abcde"), st.one_of(st.none(), st.integers(-3, 3))),
                  min_size=0, max_size=30)


@SETTINGS
@given(rows=groups, largest=st.booleans())
def test_keep_extreme_matches_brute_force(spark, rows, largest):
    df = spark.createDataFrame(rows, "g string, m long").repartition(3)
    got = sorted(tuple(r) for r in keep_extreme(df, "m", largest=largest).collect())
    values = [m for _, m in rows if m is not None]
    best = (max if largest else min)(values) if values else None
    assert got == sorted((g, m) for g, m in rows if m is not None and m == best)
    per = sorted(tuple(r) for r in keep_extreme(df, "m", largest=largest, by=["g"]).collect())
    want = []
    for g in set(g for g, _ in rows):
        vals = [m for h, m in rows if h == g and m is not None]
        if vals:
            b = (max if largest else min)(vals)
            want += [(g, m) for h, m in rows if h == g and m == b]
    assert per == sorted(want)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=40),
       parts=st.integers(1, 6))
def test_ordered_prefix_max_and_index(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long").repartition(parts)
    tagged = range_ordered(df, ["k"])
    for lag in (1, 2):
        got = {r["k"]: r["m"] for r in prefix_max_before(tagged, "v", lag, "m").collect()}
        for i in range(len(values)):
            seen = [v for v in values[: max(i - lag + 1, 0)] if v is not None]
            assert got[i] == (max(seen) if seen else None)
    assert {r["k"]: r["row_index"] for r in with_global_index(tagged).collect()} == {i: i for i in range(len(values))}


positions = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 2**40)), st.one_of(st.none(), st.integers(1, 9)),
    st.one_of(st.none(), st.sampled_from(["N1", " N2", "s3 "])),
    st.integers(0, 86_399),
    st.one_of(st.none(), st.sampled_from(["N1I1", "i1s1", " I2N2 "])),
    st.one_of(st.none(), st.floats(-1, 600, allow_nan=False)),
    st.one_of(st.none(), st.floats(-1, 600, allow_nan=False)),
    st.one_of(st.none(), st.floats(0, 40, allow_nan=False))), min_size=0, max_size=20)

START = datetime(2026, 5, 4, tzinfo=timezone.utc)


@SETTINGS
@given(rows=positions)
def test_decode_inverts_encode_and_counts_add_up(spark, rows):
    log = spark.createDataFrame(
        [(n, dn, o, o, float(t), link, x, s, v) for n, dn, o, t, link, x, s, v in rows], schemas.LOG)
    encoded = replay.encode_messages(log, START).withColumn("value", F.col("value").cast("binary"))
    back = sorted(map(tuple, decode_messages(encoded).collect()), key=repr)
    assert back == sorted(map(tuple, replay.to_positions(log, START).collect()), key=repr)
    stats = stores.batch_link_stats(replay.to_positions(log, START))
    total = stats.agg(F.coalesce(F.sum("vcount"), F.lit(0))).first()[0]
    assert total == sum(1 for r in rows if r[0] is not None)
    times = {r["time"].replace(tzinfo=timezone.utc) for r in replay.to_positions(log, START).collect()}
    assert times <= {START + timedelta(seconds=r[3]) for r in rows}
