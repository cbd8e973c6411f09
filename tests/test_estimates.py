"""Learned estimates: checked on held-out data, and on a made-up series with a known answer."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadflow.operators import learn
from roadflow.plans import learn as learn_jobs


def test_travel_time_estimates_beat_free_flow_on_held_out_trips(spark, data_root):
    est = learn_jobs.travel_time_estimator(spark, f"{data_root}/sf0.01")
    test = est.where((F.col("split") == "test") & F.col("free_flow_time").isNotNull())
    row = test.agg(
        F.avg(F.abs(F.col("estimated_travel_time") - F.col("actual_travel_time"))).alias("model"),
        F.avg(F.abs(F.col("free_flow_time") - F.col("actual_travel_time"))).alias("baseline"),
        F.count(F.lit(1)).alias("n")).first()
    assert row["n"] > 0
    assert row["model"] < row["baseline"]
    assert est.where(F.col("estimated_travel_time").isNull() & F.col("free_flow_time").isNotNull()).count() == 0


def test_a_running_trip_takes_at_least_as_long_as_it_has_so_far(spark):
    # Made-up trips: one finished in 100 s, one still runs after 900 s.
    trips = spark.createDataFrame(
        [(1, "A", "B", 0.0, True, 100.0, 80.0), (2, "A", "B", 100.0, False, None, 20.0)],
        "name long, orig string, dest string, departure_t double, completed boolean, travel_time double, "
        "free_flow_time double")
    paths = spark.createDataFrame([("A", "B", 50.0)], "orig string, dest string, free_flow_time double")
    end = spark.createDataFrame([(1000.0,)], "end_t double")
    out = {r["name"]: r for r in learn.travel_time_estimates(trips, paths, end, 0.0).collect()}
    assert out[1]["estimated_travel_time"] == 100.0
    assert out[2]["estimated_travel_time"] == 900.0 and out[2]["free_flow_time"] == 50.0


def test_speed_forecasts_beat_free_flow_on_a_later_quarter_hour(spark, data_root):
    stats = spark.read.parquet(f"{data_root}/sf0.01/stored_link_stats.parquet")
    links = spark.read.parquet(f"{data_root}/sf0.01/road_links.parquet")
    cut = datetime(2026, 5, 4, 8)
    bins = learn.speed_bins(stats.where(F.col("time") < F.lit(cut)), links)
    forecast = learn.forecast_speeds(bins, links, learn.fit_speed_model(bins))
    assert forecast.count() == links.select("link").distinct().count()
    assert [r[0] for r in forecast.select("forecast_start").distinct().collect()] == [cut]
    later = learn.speed_bins(stats, links).where(F.col("bin") == F.lit(cut)).select("link", "speed")
    row = forecast.join(later, "link").agg(
        F.avg(F.abs(F.col("forecast_speed") - F.col("speed"))).alias("model"),
        F.avg(F.abs(F.col("free_flow_speed") - F.col("speed"))).alias("baseline"),
        F.count(F.lit(1)).alias("n")).first()
    assert row["n"] > 0
    assert row["model"] < row["baseline"]


def test_speed_forecast_follows_a_steady_link(spark):
    start = datetime(2026, 5, 4)
    # Made-up statistics: link A holds 10 m/s all day, link B 4 m/s.
    rows = [(f"id{i}{link}", link, start + timedelta(minutes=5 * i), 1, speed)
            for i in range(48) for link, speed in (("A", 10.0), ("B", 4.0))]
    stats = spark.createDataFrame(rows, "_id string, link string, time timestamp, vcount long, vspeed double")
    links = spark.createDataFrame([("A", 15.0), ("B", 15.0)], "link string, free_flow_speed double")
    bins = learn.speed_bins(stats, links)
    out = {r["link"]: r for r in learn.forecast_speeds(bins, links, learn.fit_speed_model(bins)).collect()}
    assert abs(out["A"]["forecast_speed"] - 10.0) < 0.5
    assert abs(out["B"]["forecast_speed"] - 4.0) < 0.5
    assert out["A"]["forecast_start"] == start + timedelta(hours=4)
