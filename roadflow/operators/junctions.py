"""Reports for junctions: queues that reach back to them, and green times that suit demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators.trips import CLEAN_LOG_CTE, VISIT_ROWS_CTE

# Digits that queue lengths are rounded to before they are compared with the link.
METRE_DIGITS = 6


def spillback_episodes(clean: DataFrame, links: DataFrame, stop_speed: float = 2.0,
                       step: float = schemas.STEP_SECONDS) -> DataFrame:
    """Episodes in which a link's queue reached back to its upstream junction.

    A queue is as long as its last standing platoon is far from the link's end, with the road
    that this platoon stands on.  An episode is a run of successive ticks."""
    net = links.select(F.col("link").alias("_link"), "start_node", "length", "jam_density", "number_of_lanes")
    rows = clean.where(F.col("x").isNotNull() & (F.col("v") < stop_speed) & (F.pmod("t", F.lit(float(step))) == 0))
    stood_on = F.coalesce("dn", F.lit(0)) / (F.col("jam_density") * F.col("number_of_lanes"))
    queues = (rows.join(net, F.col("link") == F.col("_link"))
              .groupBy("link", "start_node", "length", "t")
              .agg(F.max(F.col("length") - F.col("x") + stood_on).alias("queue")))
    # At most one row for each tick of a link.
    tick = F.row_number().over(Window.partitionBy("link").orderBy("t"))
    full = queues.where(F.round("queue", METRE_DIGITS) >= F.col("length")).withColumn("_run", F.col("t") - tick * step)
    return (full.groupBy("link", "start_node", "_run")
            .agg(F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.max("queue").alias("max_queue_length"))
            .select("link", F.col("start_node").alias("junction"), "start_t", "end_t",
                    (F.col("end_t") - F.col("start_t") + step).alias("duration"), "max_queue_length"))


def green_split(visits: DataFrame, links: DataFrame, signal_time: int = schemas.SIGNAL_TIME) -> DataFrame:
    """Per junction, hour and signal group, a share of the cycle by the group's busiest lane.

    The cycle is what fixed green times of ``signal_time`` seconds add up to."""
    net = links.select(F.col("link").alias("_link"), F.col("end_node").alias("junction"), "signal_group", "number_of_lanes")
    demand = (visits.groupBy("link", F.floor(F.col("entry_t") / 3600).cast("int").alias("hour"))
              .agg(F.sum(F.coalesce("dn", F.lit(0))).alias("vehicles"))
              .join(net, F.col("link") == F.col("_link"))
              .groupBy("junction", "hour", "signal_group")
              .agg(F.max(F.col("vehicles") / F.col("number_of_lanes")).alias("lane_demand")))
    hours = (demand.groupBy("junction", "hour").agg(F.sum("lane_demand").alias("_total")).where("_total > 0"))
    groups = net.select("junction", "signal_group").distinct()
    cycles = groups.groupBy("junction").agg((F.count("*") * signal_time).alias("_cycle"))
    own = F.coalesce("lane_demand", F.lit(0.0))
    return (hours.join(groups.join(cycles, "junction"), "junction")
            .join(demand, ["junction", "hour", "signal_group"], "left")
            .select("junction", "hour", "signal_group", own.alias("lane_demand"),
                    (F.col("_cycle") * own / F.col("_total")).alias("green_time")))


# Expected-result SQL (DuckDB dialect).
LINK_SPILLBACK_DURATION_SQL = "WITH " + CLEAN_LOG_CTE + """,
queues AS (
  SELECT c.link, ANY_VALUE(l.start_node) AS junction, ANY_VALUE(l.length) AS length, c.t,
         MAX(l.length - c.x + COALESCE(c.dn, 0) / (l.jam_density * l.number_of_lanes)) AS q
  FROM clean c JOIN road_links l ON l.link = c.link
  WHERE c.v < 2 AND c.x IS NOT NULL AND c.t % 5 = 0 GROUP BY c.link, c.t),
reached AS (
  SELECT *, t - 5 * row_number() OVER (PARTITION BY link ORDER BY t) AS run FROM queues WHERE round(q, 6) >= length)
SELECT link, ANY_VALUE(junction) AS junction, MIN(t) AS start_t, MAX(t) AS end_t, MAX(t) - MIN(t) + 5 AS duration,
       MAX(q) AS max_queue_length
FROM reached GROUP BY link, run
"""

SIGNAL_GREEN_SPLIT_SQL = "WITH " + VISIT_ROWS_CTE + """,
demand AS (
  SELECT l.end_node AS junction, l.signal_group, CAST(floor(v.entry_t / 3600) AS INT) AS hour,
         SUM(COALESCE(v.dn, 0)) / ANY_VALUE(l.number_of_lanes) AS per_lane
  FROM visits v JOIN road_links l ON l.link = v.link GROUP BY l.link, 1, 2, 3),
signals AS (SELECT DISTINCT end_node AS junction, signal_group FROM road_links),
split AS (
  SELECT s.junction, h.hour, s.signal_group, COALESCE(MAX(d.per_lane), 0) AS lane_demand
  FROM signals s JOIN (SELECT DISTINCT junction, hour FROM demand) h ON h.junction = s.junction
  LEFT JOIN demand d ON d.junction = s.junction AND d.hour = h.hour AND d.signal_group = s.signal_group GROUP BY 1, 2, 3)
SELECT *, 20 * COUNT(*) OVER w * lane_demand / SUM(lane_demand) OVER w AS green_time
FROM split WINDOW w AS (PARTITION BY junction, hour) QUALIFY SUM(lane_demand) OVER w > 0
"""
