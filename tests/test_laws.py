"""Laws the jobs must keep on the real tables: orders, round trips, error bounds, formats."""

import glob
import json
from collections import Counter

from pyspark.sql import functions as F

from roadflow.plans import logs, stores, streams, topic


def test_sorted_log_is_ordered_and_complete(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    out = logs.sort_trajectory_log(spark, d, out_dir=scratch + "/csv")
    rows = out.collect()
    keys = [(r["t"], r["name"]) for r in rows]
    assert keys == sorted(keys)
    original = Counter(tuple(r) for r in spark.read.parquet(f"{d}/trajectory_log.parquet").collect())
    assert Counter(tuple(r) for r in rows) == original
    first_lines = {open(p).readline().strip() for p in glob.glob(scratch + "/csv/part-*.csv")}
    assert first_lines == {"name,dn,orig,dest,t,link,x,s,v"}


def test_result_messages_format(spark, data_root):
    rows = stores.result_messages(spark, f"{data_root}/odd").collect()
    for r in rows[:2000]:
        doc = json.loads(r["value"])
        assert list(doc)[: len(doc)] == [k for k in ("link", "time", "vcount", "vspeed") if k in doc]
        assert doc["time"].endswith(".000Z") and doc["time"][10] == "T"
        assert r["key"] == doc.get("link")
    assert any("vspeed" not in json.loads(r["value"]) for r in rows)


def test_replay_is_in_tick_order_and_decodes_back(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = logs.replay_positions(spark, d).collect()
    ticks = [r["tick"] for r in rows]
    assert ticks == sorted(ticks)
    assert all(t % 5 == 0 for t in ticks)
    assert all(json.loads(r["value"])["time"][2] == "/" for r in rows)


def test_approximate_quantiles_stay_in_the_rank_band(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r["link"]: r for r in stores.approx_link_speed_quantiles(spark, d).collect()}
    speeds = (spark.read.parquet(f"{d}/stored_positions.parquet")
              .where(F.col("link").isNotNull() & F.col("speed").isNotNull() & ~F.isnan("speed"))
              .groupBy("link").agg(F.collect_list("speed").alias("s")).collect())
    for row in speeds:
        values, n = row["s"], len(row["s"])
        got = est[row["link"]]
        assert got["observations"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[name]
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_approximate_distinct_counts_stay_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {(r["link"], r["hour"]): r["est_platoons"] for r in stores.approx_distinct_platoons(spark, d).collect()}
    exact = (spark.read.parquet(f"{d}/stored_positions.parquet")
             .where(F.col("link").isNotNull() & F.col("time").isNotNull() & F.col("name").isNotNull())
             .groupBy("link", F.date_trunc("hour", "time").alias("hour"))
             .agg(F.countDistinct("name").alias("d")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r["link"], r["hour"])] - r["d"]) <= max(0.05 * r["d"], 2)


def test_heavy_hitters_cover_every_link_over_one_percent(spark, data_root):
    d = f"{data_root}/odd"
    got = {r["link"]: r["est_count"] for r in topic.approx_top_links(spark, d).collect()}
    decoded = topic.decode_positions(spark, d).where(F.col("link").isNotNull())
    counts = {r["link"]: r["count"] for r in decoded.groupBy("link").count().collect()}
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in got.items())


def test_stream_dedup_keeps_one_row_per_platoon_and_instant(spark, data_root):
    d = f"{data_root}/odd"
    rows = streams.stream_dedup_positions(spark, d).collect()
    keys = Counter((r["name"], r["time"]) for r in rows)
    assert max(keys.values()) == 1
    want = {(r["name"], r["time"]) for r in topic.decode_positions(spark, d)
            .where(F.col("name").isNotNull() & F.col("time").isNotNull()).collect()}
    assert set(keys) == want


def test_partitioned_store_prunes_by_date(spark, data_root, scratch):
    out = scratch + "/by-date"
    table = topic.store_positions_partitioned(spark, f"{data_root}/odd", out_dir=out)
    assert table.count() == spark.read.parquet(f"{data_root}/odd/position_messages.parquet").count()
    part = sorted(glob.glob(out + "/event_date=2026-05-04/*.parquet"))[0]
    import pyarrow.parquet as pq
    assert str(pq.read_schema(part).field("time").type) == "timestamp[us, tz=UTC]"
    day = table.where(F.col("event_date") == "2026-05-04")
    assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().executedPlan().toString()
    assert day.count() == table.where(F.to_date("time") == "2026-05-04").count()


def test_keyed_merges_are_idempotent(spark, data_root, scratch):
    d = f"{data_root}/odd"
    first = Counter(tuple(r) for r in stores.upsert_link_stats(spark, d, target=scratch + "/s", batch_id=3).collect())
    again = Counter(tuple(r) for r in stores.upsert_link_stats(spark, d, target=scratch + "/s", batch_id=3).collect())
    other = Counter(tuple(r) for r in stores.upsert_link_stats(spark, d, target=scratch + "/s", batch_id=4).collect())
    assert first == again == other
    a = Counter(tuple(r) for r in stores.dedupe_stored_positions(spark, d, target=scratch + "/p").collect())
    b = Counter(tuple(r) for r in stores.dedupe_stored_positions(spark, d, target=scratch + "/p", batch_id=1).collect())
    assert a == b


def test_results_topic_carries_the_stream_statistics(spark, data_root, scratch):
    d = f"{data_root}/odd"
    msgs = streams.stream_results_topic(spark, d, out_dir=scratch + "/r").collect()
    stats = streams.stream_link_stats(spark, d, out_dir=scratch + "/s").collect()
    want = Counter((r["link"], r["time"].strftime("%Y-%m-%dT%H:%M:%S.000Z"), r["vcount"], r["vspeed"])
                   for r in stats)
    got = Counter()
    for m in msgs:
        doc = json.loads(m["value"])
        assert m["key"] == doc.get("link")
        got[(doc.get("link"), doc["time"], doc["vcount"], doc.get("vspeed"))] += 1
    assert got == want


def test_encoded_messages_decode_back_to_positions(spark, data_root):
    from roadflow.functions.codec import decode_messages
    d = f"{data_root}/odd"
    encoded = logs.encode_position_messages(spark, d).withColumn("value", F.col("value").cast("binary"))
    back = Counter(tuple(r) for r in decode_messages(encoded).collect())
    assert back == Counter(tuple(r) for r in logs.log_to_positions(spark, d).collect())


def test_detours_are_never_shorter_than_the_shortest_route(spark, data_root):
    from roadflow.plans import network
    rows = network.route_detour_ratio(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r["route_length"] >= r["shortest_length"] - 1e-9 for r in rows)


def test_shortest_paths_obey_the_triangle_inequality(spark, data_root):
    from roadflow.plans import network
    d = f"{data_root}/sf0.001"
    paths = {(r["origin"], r["destination"]): r["travel_time"]
             for r in network.free_flow_shortest_paths(spark, d).collect()}
    links = spark.read.parquet(f"{d}/road_links.parquet").collect()
    for link in links:
        direct = link["length"] / link["free_flow_speed"]
        assert paths[(link["start_node"], link["end_node"])] <= direct + 1e-9
    for (a, b), ab in list(paths.items())[:3000]:
        for link in links[:50]:
            if link["start_node"] == b and (a, link["end_node"]) in paths and a != link["end_node"]:
                assert paths[(a, link["end_node"])] <= ab + link["length"] / link["free_flow_speed"] + 1e-9


def test_range_questions_prune_date_partitions(spark, data_root, scratch):
    from roadflow.operators import rangeq
    table = topic.store_positions_partitioned(spark, f"{data_root}/odd", out_dir=scratch + "/by-date")
    rows = rangeq.time_range(table, "2026-05-04 07:00:00", "2026-05-04 09:00:00")
    assert "PartitionFilters: [isnotnull(event_date" in rows._jdf.queryExecution().executedPlan().toString()
    want = table.where(F.col("time").between("2026-05-04 07:00:00", "2026-05-04 09:00:00")).count()
    assert rows.count() == want > 0
