"""Jobs on the road network: shortest paths, reachability, detours and congestion chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import closures, network, trips
from roadflow.session import dimension
from roadflow.sources import tables


def free_flow_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.free_flow_paths(tables.read_links(spark, tables_dir))


def free_flow_isochrones(spark: SparkSession, tables_dir: str, budget: float = 300.0) -> DataFrame:
    links = tables.read_links(spark, tables_dir)
    return network.isochrones(links, network.free_flow_paths(links, budget), budget)


def observed_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = dimension(tables.read_links(spark, tables_dir))
    clean = trips.clean_log(tables.read_log(spark, tables_dir))
    return network.observed_paths(links, trips.link_visits(clean), trips.trip_table(clean, links))


def route_detour_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = dimension(tables.read_links(spark, tables_dir))
    clean = trips.clean_log(tables.read_log(spark, tables_dir))
    return network.detour_ratios(links, trips.link_visits(clean), trips.trip_table(clean, links))


def link_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much longer the day's trips would take at free flow if one link alone were closed."""
    links = tables.read_links(spark, tables_dir)
    clean = trips.clean_log(tables.read_log(spark, tables_dir))
    return closures.closure_impact(links, trips.trip_table(clean, dimension(links)))


def congestion_spillback_chains(spark: SparkSession, tables_dir: str, ratio: float = 0.25) -> DataFrame:
    links = dimension(tables.read_links(spark, tables_dir))
    # Partitioned by instant once: de-duplication and the per-(t, link) means share it.
    log = trips.clean_log(tables.read_log(spark, tables_dir), key="t")
    rows = log.where(trips.on_link(F.col("link")) & (F.pmod("t", F.lit(float(schemas.STEP_SECONDS))) == 0))
    speeds = rows.groupBy("t", "link").agg(F.avg("v").alias("mean_speed"))
    return network.congested_chains(speeds, links, ratio)
