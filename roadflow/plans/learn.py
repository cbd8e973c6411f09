"""Jobs that learn from the stores and the log: speed forecasts and travel-time estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import learn, network, trips
from roadflow.session import dimension
from roadflow.sources import tables


def link_speed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a next-quarter-hour speed model on the statistics store and forecast every link."""
    links = dimension(tables.read_links(spark, tables_dir))
    bins = learn.speed_bins(tables.read_stored_link_stats(spark, tables_dir), links).cache()
    return learn.forecast_speeds(bins, links, learn.fit_speed_model(bins))


def travel_time_estimator(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """Learn trip travel times on completed trips; estimate held-out and unfinished trips."""
    links = dimension(tables.read_links(spark, tables_dir))
    clean = trips.clean_log(tables.read_log(spark, tables_dir))
    paths = network.free_flow_paths(links).select(
        F.col("origin").alias("orig"), F.col("destination").alias("dest"), F.col("travel_time").alias("free_flow_time"))
    return learn.travel_time_estimates(trips.trip_table(clean, links), paths, clean.agg(F.max("t").alias("end_t")),
                                       test_share)
