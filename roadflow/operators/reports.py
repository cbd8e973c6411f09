"""Network, link and origin-destination traffic reports from the trajectory log.

Counts, totals, means and population deviations are weighted by platoon size
(``dn``; a null size weighs 0).  Inputs are the cleaned log (see
:func:`roadflow.operators.trips.clean_log`) and the road network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators.trips import (CLEAN_LOG_CTE, TRIPS_CTE, VISIT_ROWS_CTE, link_visits, on_link,
                                     ordered_rows)


def _w(dn: str = "dn") -> Column:
    return F.coalesce(F.col(dn), F.lit(0)).cast("long")


def _weighted_mean(value: Column, weight: Column) -> Column:
    total = F.sum(F.when(value.isNotNull(), weight))
    return F.try_divide(F.sum(value * weight), F.when(total != 0, total))


def _weighted_std(value: Column, weight: Column) -> Column:
    """Population deviation via E[x^2] - E[x]^2, clamped at 0 against rounding."""
    total = F.sum(F.when(value.isNotNull(), weight))
    wt = F.when(total != 0, total)
    mean = F.try_divide(F.sum(value * weight), wt)
    second = F.try_divide(F.sum(value * value * weight), wt)
    return F.when(mean.isNotNull(), F.sqrt(F.greatest(second - mean * mean, F.lit(0.0))))


def network_summary(trips: DataFrame) -> DataFrame:
    """Exactly one row of dn-weighted network totals, even for an empty log."""
    w = _w()
    done = F.col("completed")
    with_delay = done & F.col("delay").isNotNull()
    completed_w = F.sum(F.when(done, w))
    delay_w = F.sum(F.when(with_delay, w))
    total_tt = F.sum(F.when(done, w * F.col("travel_time")))
    total_delay = F.sum(F.when(with_delay, w * F.col("delay")))
    agg = trips.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(completed_w, F.lit(0)).cast("bigint").alias("completed_trips"),
        total_tt.alias("total_travel_time"),
        F.try_divide(total_tt, F.when(completed_w != 0, completed_w)).alias("mean_travel_time"),
        total_delay.alias("total_delay"),
        F.try_divide(total_delay, F.when(delay_w != 0, delay_w)).alias("mean_delay"))
    return agg


def link_summary(clean: DataFrame, links: DataFrame) -> DataFrame:
    """One row per network link: passed and remaining vehicles, travel-time statistics."""
    visits = link_visits(clean)
    w = _w()
    closed = F.col("exit_t").isNotNull()
    tt = F.when(closed, F.col("travel_time"))
    per_link = visits.groupBy("link").agg(
        F.sum(F.when(closed, w)).alias("_vol"),
        F.sum(F.when(~closed, w)).alias("_remain"),
        _weighted_mean(tt, w).alias("mean_travel_time"),
        _weighted_std(tt, w).alias("std_travel_time"))
    net = links.select("link", (F.col("length") / F.col("free_flow_speed")).alias("free_flow_time"))
    # The aggregate has one row per link seen; the network side decides which links appear.
    out = net.join(per_link, "link", "left")
    return out.select(
        "link",
        F.coalesce("_vol", F.lit(0)).cast("bigint").alias("traffic_volume"),
        F.coalesce("_remain", F.lit(0)).cast("bigint").alias("vehicles_remain"),
        "free_flow_time", "mean_travel_time", "std_travel_time")


def link_demand(summary: DataFrame, horizon: int = schemas.DEMAND_HORIZON,
                signal_time: int = schemas.SIGNAL_TIME) -> DataFrame:
    """Average demand per link over a fixed horizon, with the fixed signal time."""
    return summary.select(
        "link", "traffic_volume", "vehicles_remain",
        ((F.col("traffic_volume") + F.col("vehicles_remain")) / F.lit(float(horizon))).alias("av_demand"),
        F.lit(signal_time).cast("int").alias("signal_time"))


def traffic_cells(clean: DataFrame, dt: float = 120.0, dx: float = 100.0,
                  step: float = schemas.STEP_SECONDS) -> DataFrame:
    """Edie flow, density and speed per link and time-space cell.

    Each on-link row stands for ``step`` seconds of its platoon in the cell.
    """
    rows = clean.where(on_link(F.col("link")) & F.col("x").isNotNull()
                       & F.col("v").isNotNull() & F.col("dn").isNotNull())
    area = float(dt) * float(dx)
    cells = rows.groupBy(
        "link",
        (F.floor(F.col("t") / dt) * dt).cast("double").alias("t_start"),
        (F.floor(F.col("x") / dx) * dx).cast("double").alias("x_start"),
    ).agg(F.sum(F.col("dn") * F.lit(float(step))).alias("_occ"),
          F.sum(F.col("dn") * F.col("v") * F.lit(float(step))).alias("_dist"))
    return cells.select(
        "link", "t_start", "x_start",
        (F.col("_occ") / area).alias("density"),
        (F.col("_dist") / area).alias("flow"),
        F.try_divide(F.col("_dist") / area, F.col("_occ") / area).alias("speed"))


def od_summary(trips: DataFrame) -> DataFrame:
    """Per origin and destination: dn-weighted trips and travel-time statistics."""
    w = _w()
    done = F.col("completed")
    tt = F.when(done, F.col("travel_time"))
    return trips.groupBy("orig", "dest").agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum(F.when(done, w)), F.lit(0)).cast("bigint").alias("completed_trips"),
        _weighted_mean(F.col("free_flow_time"), w).alias("mean_free_flow_time"),
        _weighted_mean(tt, w).alias("mean_travel_time"),
        _weighted_std(tt, w).alias("std_travel_time"))


def vehicle_log(clean: DataFrame, names: list[int] | None = None) -> DataFrame:
    """On-link time series (t, link, v, x, visit_no) of the selected platoons, or all."""
    rows = clean
    if names is not None:
        rows = rows.where(F.col("name").isin([int(n) for n in names]))
    return (ordered_rows(rows).where(F.col("visit_no").isNotNull())
            .select("name", "t", "link", "v", "x", "visit_no"))


def network_frames(clean: DataFrame, links: DataFrame, every: float = 60.0) -> DataFrame:
    """Vehicles, density and mean speed on every network link at each frame instant.

    The output is by definition the dense frame x link grid an animation draws.  The
    frame list (one row per distinct frame instant) and the network are both bounded
    dimensions; the caller checks the network's size and marks it for broadcast if it is small.
    """
    frames = clean.where(F.pmod(F.col("t"), F.lit(float(every))) == 0).select("t").distinct()
    w = _w()
    v_ok = F.col("v").isNotNull()
    # With the log partitioned by t (clean_log(key="t")) the frames, the statistics and
    # the grid (the broadcast network keeps the frames' partitioning) all share one
    # partitioning, so the grid joins the statistics without another shuffle.
    stats = (clean.where(on_link(F.col("link")) & (F.pmod(F.col("t"), F.lit(float(every))) == 0))
             .groupBy("t", "link")
             .agg(F.sum(w).alias("_veh"),
                  F.sum(F.when(v_ok, w * F.col("v"))).alias("_vw"),
                  F.sum(F.when(v_ok, w)).alias("_w")))
    grid = frames.crossJoin(links.select("link", "length"))
    out = grid.join(stats, ["t", "link"], "left")
    vehicles = F.coalesce("_veh", F.lit(0)).cast("bigint")
    return out.select(
        "t", "link", vehicles.alias("vehicles"),
        (vehicles / F.col("length")).alias("density"),
        F.try_divide(F.col("_vw"), F.when(F.col("_w") != 0, F.col("_w"))).alias("mean_speed"))


# Multiplier and modulus of the reproducible platoon sample (Knuth's multiplicative hash).
SAMPLE_MULTIPLIER = 2654435761
SAMPLE_MODULUS = 4294967296


def sampled(name: Column, ratio: float) -> Column:
    """True for platoons in the reproducible hash sample of the given ratio."""
    h = F.pmod(name.cast("decimal(38,0)") * F.lit(SAMPLE_MULTIPLIER).cast("decimal(38,0)"),
               F.lit(SAMPLE_MODULUS).cast("decimal(38,0)"))
    return h < F.lit(ratio * SAMPLE_MODULUS)


def sampled_traces(clean: DataFrame, links: DataFrame, ratio: float = 0.3, length: int = 5) -> DataFrame:
    """Map coordinates and trailing traces of a hash sample of platoons."""
    net = links.select(F.col("link").alias("_lk"), "x0", "y0", "x1", "y1",
                       F.col("length").alias("_len"))
    rows = clean.where(sampled(F.col("name"), ratio) & on_link(F.col("link")) & F.col("x").isNotNull())
    rows = rows.join(net, rows["link"] == net["_lk"])
    rows = rows.select("name", "t", "link", "x", "v",
                       (F.col("x0") + (F.col("x1") - F.col("x0")) * F.col("x") / F.col("_len")).alias("map_x"),
                       (F.col("y0") + (F.col("y1") - F.col("y0")) * F.col("x") / F.col("_len")).alias("map_y"))
    trail = Window.partitionBy("name").orderBy("t", "link", "x", "v").rowsBetween(1 - length, 0)
    return rows.select("name", "t", "link", "map_x", "map_y",
                       F.collect_list("map_x").over(trail).alias("trace_x"),
                       F.collect_list("map_y").over(trail).alias("trace_y"))


# Expected-result SQL (DuckDB dialect) for the reports, used by the tests.

NETWORK_SUMMARY_SQL = "WITH " + TRIPS_CTE + """
SELECT CAST(COALESCE(SUM(COALESCE(dn, 0)), 0) AS BIGINT) AS total_trips,
       CAST(COALESCE(SUM(CASE WHEN completed THEN COALESCE(dn, 0) END), 0) AS BIGINT) AS completed_trips,
       SUM(CASE WHEN completed THEN COALESCE(dn, 0) * travel_time END) AS total_travel_time,
       SUM(CASE WHEN completed THEN COALESCE(dn, 0) * travel_time END)
         / NULLIF(SUM(CASE WHEN completed THEN COALESCE(dn, 0) END), 0) AS mean_travel_time,
       SUM(CASE WHEN completed AND delay IS NOT NULL THEN COALESCE(dn, 0) * delay END) AS total_delay,
       SUM(CASE WHEN completed AND delay IS NOT NULL THEN COALESCE(dn, 0) * delay END)
         / NULLIF(SUM(CASE WHEN completed AND delay IS NOT NULL THEN COALESCE(dn, 0) END), 0) AS mean_delay
FROM trips
"""

LINK_SUMMARY_SQL = "WITH " + VISIT_ROWS_CTE + """,
agg AS (
  SELECT link, SUM(CASE WHEN exit_t IS NOT NULL THEN COALESCE(dn, 0) END) AS vol,
         SUM(CASE WHEN exit_t IS NULL THEN COALESCE(dn, 0) END) AS remain,
         SUM(CASE WHEN exit_t IS NOT NULL THEN COALESCE(dn, 0) * travel_time END)
           / NULLIF(SUM(CASE WHEN exit_t IS NOT NULL THEN COALESCE(dn, 0) END), 0) AS m,
         SUM(CASE WHEN exit_t IS NOT NULL THEN COALESCE(dn, 0) * travel_time * travel_time END)
           / NULLIF(SUM(CASE WHEN exit_t IS NOT NULL THEN COALESCE(dn, 0) END), 0) AS m2
  FROM visits GROUP BY link)
SELECT l.link, CAST(COALESCE(vol, 0) AS BIGINT) AS traffic_volume, CAST(COALESCE(remain, 0) AS BIGINT) AS vehicles_remain,
       l.length / l.free_flow_speed AS free_flow_time, m AS mean_travel_time,
       CASE WHEN m IS NOT NULL THEN sqrt(greatest(m2 - m * m, 0)) END AS std_travel_time
FROM road_links l LEFT JOIN agg USING (link)
"""

LINK_DEMAND_SQL = """
SELECT link, traffic_volume, vehicles_remain, (traffic_volume + vehicles_remain) / 3600.0 AS av_demand,
       CAST(20 AS INT) AS signal_time
FROM (""" + LINK_SUMMARY_SQL + ")"

LINK_TRAFFIC_STATE_SQL = "WITH " + CLEAN_LOG_CTE + """
SELECT link, floor(t / 120) * 120.0 AS t_start, floor(x / 100) * 100.0 AS x_start,
       SUM(dn * 5.0) / 12000.0 AS density, SUM(dn * v * 5.0) / 12000.0 AS flow,
       SUM(dn * v * 5.0) / SUM(dn * 5.0) AS speed
FROM clean WHERE link NOT IN ('waiting_at_origin_node', 'trip_end') AND x IS NOT NULL AND v IS NOT NULL
  AND dn IS NOT NULL
GROUP BY 1, 2, 3
"""

OD_SUMMARY_SQL = "WITH " + TRIPS_CTE + """
SELECT orig, dest, CAST(COALESCE(SUM(COALESCE(dn, 0)), 0) AS BIGINT) AS total_trips,
       CAST(COALESCE(SUM(CASE WHEN completed THEN COALESCE(dn, 0) END), 0) AS BIGINT) AS completed_trips,
       SUM(COALESCE(dn, 0) * free_flow_time)
         / NULLIF(SUM(CASE WHEN free_flow_time IS NOT NULL THEN COALESCE(dn, 0) END), 0) AS mean_free_flow_time,
       SUM(CASE WHEN completed THEN COALESCE(dn, 0) * travel_time END)
         / NULLIF(SUM(CASE WHEN completed THEN COALESCE(dn, 0) END), 0) AS mean_travel_time,
       CASE WHEN SUM(CASE WHEN completed THEN COALESCE(dn, 0) END) <> 0 THEN
       sqrt(greatest(SUM(CASE WHEN completed THEN COALESCE(dn, 0) * travel_time * travel_time END)
         / NULLIF(SUM(CASE WHEN completed THEN COALESCE(dn, 0) END), 0)
         - power(SUM(CASE WHEN completed THEN COALESCE(dn, 0) * travel_time END)
         / NULLIF(SUM(CASE WHEN completed THEN COALESCE(dn, 0) END), 0), 2), 0)) END AS std_travel_time
FROM trips GROUP BY orig, dest
"""

VEHICLE_LOG_SQL = "WITH " + VISIT_ROWS_CTE + """
SELECT name, t, link, v, x, CAST(visit_no AS INT) AS visit_no FROM visit_rows WHERE visit_no IS NOT NULL
"""

NETWORK_FRAMES_SQL = "WITH " + CLEAN_LOG_CTE + """,
frames AS (SELECT DISTINCT t FROM clean WHERE t % 60 = 0),
s AS (SELECT t, link, SUM(COALESCE(dn, 0)) AS veh,
             SUM(CASE WHEN v IS NOT NULL THEN COALESCE(dn, 0) * v END) AS vw,
             SUM(CASE WHEN v IS NOT NULL THEN COALESCE(dn, 0) END) AS w
      FROM clean WHERE link NOT IN ('waiting_at_origin_node', 'trip_end') AND t % 60 = 0 GROUP BY t, link)
SELECT f.t, l.link, CAST(COALESCE(veh, 0) AS BIGINT) AS vehicles, COALESCE(veh, 0) / l.length AS density,
       vw / NULLIF(w, 0) AS mean_speed
FROM frames f CROSS JOIN road_links l LEFT JOIN s ON s.t = f.t AND s.link = l.link
"""

SAMPLED_TRACES_SQL = "WITH " + CLEAN_LOG_CTE + """,
r AS (
  SELECT c.name, c.t, c.link, c.x, c.v, l.x0 + (l.x1 - l.x0) * c.x / l.length AS map_x,
         l.y0 + (l.y1 - l.y0) * c.x / l.length AS map_y
  FROM clean c JOIN road_links l ON l.link = c.link
  WHERE c.x IS NOT NULL
    AND (((CAST(c.name AS HUGEINT) * 2654435761) % 4294967296) + 4294967296) % 4294967296
        < 0.3 * 4294967296)
SELECT name, t, link, map_x, map_y,
       list(map_x) OVER w AS trace_x, list(map_y) OVER w AS trace_y
FROM r WINDOW w AS (PARTITION BY name ORDER BY t, link, x, v ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
