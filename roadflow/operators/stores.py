"""Maintenance and reports over the position and statistics stores.

The merge jobs keep keyed target tables (upsert semantics, see
:mod:`roadflow.sources.keyed`): each write lands in its own batch partition and readers
reduce by key with the rules below, so re-running with the same input leaves the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.extremes import keep_extreme
from roadflow.session import cut_lineage, dimension


def batch_link_stats(positions: DataFrame) -> DataFrame:
    """Per (link, time): rows with a name, and their mean speed; null link is a group."""
    return (positions.where(F.col("time").isNotNull())
            .groupBy("link", "time")
            .agg(F.count("name").alias("vcount"), F.avg("speed").alias("vspeed")))


def dedupe_positions(positions: DataFrame) -> DataFrame:
    """One row per (name, time): the stored row with the smallest _id.

    Picked with a keyed min over a struct led by _id, which combines partially, so a
    platoon and instant stored many times is reduced on every task first.
    """
    keyed = positions.where(F.col("name").isNotNull() & F.col("time").isNotNull())
    cols = schemas.STORED_POSITION_COLUMNS
    best = keyed.groupBy("name", "time").agg(F.min(F.struct(*cols)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_link_stats(stats: DataFrame) -> DataFrame:
    """Statistics keyed on (link, time): retried copies once, partial writers summed."""
    docs = stats.where(F.col("link").isNotNull()).select("link", "time", "vcount", "vspeed").distinct()
    has = F.col("vspeed").isNotNull()
    agg = docs.groupBy("link", "time").agg(
        F.sum("vcount").cast("bigint").alias("vcount"),
        F.sum(F.when(has, F.col("vcount") * F.col("vspeed"))).alias("_wsum"),
        F.sum(F.when(has, F.col("vcount"))).alias("_w"))
    return agg.select("link", "time", "vcount",
                      F.try_divide(F.col("_wsum"), F.when(F.col("_w") != 0, F.col("_w"))).alias("vspeed"))


def latest_state(positions: DataFrame) -> DataFrame:
    """Per platoon: its latest stored position and the number of its timed rows."""
    rows = positions.where(F.col("name").isNotNull() & F.col("time").isNotNull())
    best = rows.groupBy("name").agg(
        F.max(F.struct(F.col("time"), F.col("position").isNotNull().alias("_has"), F.col("position"),
                       F.col("link"), F.col("speed"))).alias("_s"),
        F.count(F.lit(1)).alias("observations"))
    return best.select("name", F.col("_s.time").alias("time"), F.col("_s.link").alias("link"),
                       F.col("_s.position").alias("position"), F.col("_s.speed").alias("speed"),
                       "observations")


def reconcile(stats: DataFrame, positions: DataFrame) -> DataFrame:
    """Stored streaming counts against a batch recount, per (link, time)."""
    stored = (stats.where(F.col("link").isNotNull()).groupBy("link", "time")
              .agg(F.sum("vcount").cast("bigint").alias("stored_vcount")))
    batch = (batch_link_stats(positions).where(F.col("link").isNotNull())
             .select("link", "time", F.col("vcount").alias("batch_vcount")))
    both = stored.join(batch, ["link", "time"], "full_outer")
    status = (F.when(F.col("stored_vcount").isNull(), "missing_in_store")
              .when(F.col("batch_vcount").isNull(), "missing_in_raw")
              .when(F.col("stored_vcount") != F.col("batch_vcount"), "count_differs")
              .otherwise("match"))
    return both.select("link", "time", "stored_vcount", "batch_vcount", status.alias("status"))


def position_gaps(positions: DataFrame, step: int = schemas.STEP_SECONDS) -> DataFrame:
    """Platoons whose stored positions miss grid ticks between first and last sighting."""
    rows = positions.where(F.col("name").isNotNull() & F.col("time").isNotNull())
    # Distinct (name, time) first: repeated rows then cost nothing downstream.
    per = rows.select("name", "time").distinct().groupBy("name").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count_if(F.pmod(F.unix_micros(F.col("time")), F.lit(step * 1_000_000)) == 0).alias("observed_ticks"))
    span = (F.unix_micros("last_time") - F.unix_micros("first_time")) / 1e6
    out = per.select("name", "first_time", "last_time", F.col("observed_ticks").cast("bigint"),
                     F.floor(span / step + 1).cast("bigint").alias("expected_ticks"))
    out = out.withColumn("missing_ticks", F.col("expected_ticks") - F.col("observed_ticks"))
    return out.where(F.col("missing_ticks") > 0)


def speed_outliers(stats: DataFrame, k: float = 3.0) -> DataFrame:
    """Stored statistics whose vspeed is more than k population deviations from the link mean."""
    rows = stats.where(F.col("link").isNotNull() & F.col("vspeed").isNotNull())
    per_link = rows.groupBy("link").agg(F.avg("vspeed").alias("link_mean"),
                                        F.stddev_pop("vspeed").alias("link_std"))
    # One link may hold a tenth of all rows: they meet its mean without a shuffle.
    out = rows.join(dimension(cut_lineage(per_link)), "link")
    return (out.where((F.col("link_std") > 0)
                      & (F.abs(F.col("vspeed") - F.col("link_mean")) > F.lit(k) * F.col("link_std")))
            .select("_id", "link", "time", "vspeed", "link_mean", "link_std"))


def speeding(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Stored positions faster than their link's free-flow speed."""
    net = links.select(F.col("link").alias("_lk"), "free_flow_speed")
    rows = positions.where(F.col("speed").isNotNull())
    out = rows.join(net, rows["link"] == net["_lk"])
    return (out.where(F.col("speed") > F.col("free_flow_speed"))
            .select("_id", "name", "link", "time", "speed", "free_flow_speed",
                    (F.col("speed") - F.col("free_flow_speed")).alias("excess")))


def hourly_link_report(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Per link and hour: observations, distinct platoons, mean speed, free-flow ratio."""
    rows = positions.where(F.col("link").isNotNull() & F.col("time").isNotNull())
    agg = rows.groupBy("link", F.date_trunc("hour", "time").alias("hour")).agg(
        F.count("name").alias("observations"),
        F.count_distinct("name").alias("platoons"),
        F.avg("speed").alias("mean_speed"))
    net = links.select(F.col("link").alias("_lk"), "free_flow_speed")
    out = agg.join(net, agg["link"] == net["_lk"], "left")
    return out.select("link", "hour", "observations", F.col("platoons").cast("bigint"), "mean_speed",
                      (F.col("mean_speed") / F.col("free_flow_speed")).alias("free_flow_ratio"))


def busiest_links_per_hour(positions: DataFrame, k: int = 10) -> DataFrame:
    """The k most observed links of every hour, ties at the cut included."""
    rows = positions.where(F.col("link").isNotNull() & F.col("time").isNotNull() & F.col("name").isNotNull())
    counts = rows.groupBy(F.date_trunc("hour", "time").alias("hour"), "link").agg(
        F.count(F.lit(1)).alias("observations"))
    # One window partition per hour holds at most one row per link.
    ranked = counts.withColumn("rank", F.rank().over(
        Window.partitionBy("hour").orderBy(F.col("observations").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k)


def slowest_links_per_hour(stats: DataFrame, digits: int = 9) -> DataFrame:
    """Per hour, the links tied for the lowest mean of per-instant mean speeds."""
    rows = stats.where(F.col("link").isNotNull() & F.col("vspeed").isNotNull())
    per = rows.groupBy(F.date_trunc("hour", "time").alias("hour"), "link").agg(
        F.avg("vspeed").alias("avg_speed"))
    return keep_extreme(per, "avg_speed", largest=False, by=["hour"], digits=digits)


def link_congestion_index(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Per link and hour: vcount-weighted mean speed and 1 - speed / free-flow speed."""
    net = links.select(F.col("link").alias("_lk"), "free_flow_speed")
    rows = stats.where(F.col("vspeed").isNotNull())
    rows = rows.join(net, rows["link"] == net["_lk"])
    agg = rows.groupBy("link", F.date_trunc("hour", "time").alias("hour")).agg(
        F.sum(F.col("vcount") * F.col("vspeed")).alias("_ws"), F.sum("vcount").alias("_w"),
        F.first("free_flow_speed").alias("_ffs"))
    agg = agg.where(F.col("_w") > 0)
    ws = F.col("_ws") / F.col("_w")
    return agg.select("link", "hour", ws.alias("weighted_speed"),
                      (F.lit(1.0) - ws / F.col("_ffs")).alias("congestion_index"))


def approx_speed_quantiles(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per link: exact count and approximate p50, p90, p99 of speed (rank error 1/accuracy)."""
    rows = positions.where(F.col("link").isNotNull() & F.col("speed").isNotNull() & ~F.isnan("speed"))
    agg = rows.groupBy("link").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("link", "observations", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_platoons(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per link and hour: HyperLogLog++ estimate of distinct platoons."""
    rows = positions.where(F.col("link").isNotNull() & F.col("time").isNotNull() & F.col("name").isNotNull())
    return rows.groupBy("link", F.date_trunc("hour", "time").alias("hour")).agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("est_platoons"))


# Expected-result SQL (DuckDB dialect) for the store jobs, used by the tests.
LINK_STATS_SQL = """
SELECT link, time, COUNT(name) AS vcount, AVG(speed) AS vspeed
FROM stored_positions WHERE time IS NOT NULL GROUP BY link, time
"""

DEDUPE_STORED_POSITIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY name, time ORDER BY _id) AS rn
  FROM stored_positions WHERE name IS NOT NULL AND time IS NOT NULL) WHERE rn = 1
"""

UPSERT_LINK_STATS_SQL = """
WITH d AS (SELECT DISTINCT link, time, vcount, vspeed FROM stored_link_stats WHERE link IS NOT NULL)
SELECT link, time, CAST(SUM(vcount) AS BIGINT) AS vcount,
       SUM(CASE WHEN vspeed IS NOT NULL THEN vcount * vspeed END)
         / NULLIF(SUM(CASE WHEN vspeed IS NOT NULL THEN vcount END), 0) AS vspeed
FROM d GROUP BY link, time
"""

PLATOON_LATEST_STATE_SQL = """
SELECT name, r.time, r.link, r.position, r.speed, observations FROM (
  SELECT name, arg_max(struct_pack(time := time, link := link, position := position, speed := speed),
                       (time, position IS NOT NULL, position)) AS r,
         COUNT(*) AS observations
  FROM stored_positions WHERE name IS NOT NULL AND time IS NOT NULL GROUP BY name)
"""

STREAM_BATCH_RECONCILE_SQL = """
WITH s AS (SELECT link, time, CAST(SUM(vcount) AS BIGINT) AS stored_vcount FROM stored_link_stats
           WHERE link IS NOT NULL GROUP BY link, time),
     b AS (SELECT link, time, COUNT(name) AS batch_vcount FROM stored_positions
           WHERE link IS NOT NULL AND time IS NOT NULL GROUP BY link, time)
SELECT COALESCE(s.link, b.link) AS link, COALESCE(s.time, b.time) AS time, stored_vcount, batch_vcount,
       CASE WHEN stored_vcount IS NULL THEN 'missing_in_store' WHEN batch_vcount IS NULL THEN 'missing_in_raw'
            WHEN stored_vcount <> batch_vcount THEN 'count_differs' ELSE 'match' END AS status
FROM s FULL OUTER JOIN b ON s.link = b.link AND s.time = b.time
"""

POSITION_GAPS_SQL = """
WITH p AS (SELECT name, MIN(time) AS first_time, MAX(time) AS last_time,
                  COUNT(DISTINCT CASE WHEN epoch_us(time) % 5000000 = 0 THEN time END) AS observed_ticks
           FROM stored_positions WHERE name IS NOT NULL AND time IS NOT NULL GROUP BY name)
SELECT *, expected_ticks - observed_ticks AS missing_ticks FROM (
  SELECT name, first_time, last_time, observed_ticks,
         CAST(floor((epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 5 + 1) AS BIGINT) AS expected_ticks
  FROM p) WHERE expected_ticks - observed_ticks > 0
"""

SPEED_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM stored_link_stats WHERE link IS NOT NULL AND vspeed IS NOT NULL),
m AS (SELECT link, AVG(vspeed) AS link_mean, STDDEV_POP(vspeed) AS link_std FROM r GROUP BY link)
SELECT _id, link, time, vspeed, link_mean, link_std FROM r JOIN m USING (link)
WHERE link_std > 0 AND abs(vspeed - link_mean) > 3 * link_std
"""

SPEEDING_OBSERVATIONS_SQL = """
SELECT p._id, p.name, p.link, p.time, p.speed, l.free_flow_speed, p.speed - l.free_flow_speed AS excess
FROM stored_positions p JOIN road_links l ON l.link = p.link
WHERE p.speed IS NOT NULL AND p.speed > l.free_flow_speed
"""

HOURLY_LINK_REPORT_SQL = """
SELECT p.link, date_trunc('hour', p.time) AS hour, COUNT(p.name) AS observations,
       COUNT(DISTINCT p.name) AS platoons, AVG(p.speed) AS mean_speed,
       AVG(p.speed) / ANY_VALUE(l.free_flow_speed) AS free_flow_ratio
FROM stored_positions p LEFT JOIN road_links l ON l.link = p.link
WHERE p.link IS NOT NULL AND p.time IS NOT NULL GROUP BY p.link, date_trunc('hour', p.time)
"""

BUSIEST_LINKS_PER_HOUR_SQL = """
SELECT * FROM (
  SELECT hour, link, observations, CAST(rank() OVER (PARTITION BY hour ORDER BY observations DESC) AS INT) AS rank
  FROM (SELECT date_trunc('hour', time) AS hour, link, COUNT(*) AS observations FROM stored_positions
        WHERE link IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10
"""

SLOWEST_LINKS_PER_HOUR_SQL = """
WITH s AS (SELECT date_trunc('hour', time) AS hour, link, AVG(vspeed) AS avg_speed FROM stored_link_stats
           WHERE link IS NOT NULL AND vspeed IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE round(avg_speed, 9) = (SELECT MIN(round(avg_speed, 9)) FROM s s2 WHERE s2.hour = s.hour)
"""

LINK_CONGESTION_INDEX_SQL = """
SELECT s.link, date_trunc('hour', s.time) AS hour, SUM(s.vcount * s.vspeed) / SUM(s.vcount) AS weighted_speed,
       1 - SUM(s.vcount * s.vspeed) / SUM(s.vcount) / ANY_VALUE(l.free_flow_speed) AS congestion_index
FROM stored_link_stats s JOIN road_links l ON l.link = s.link
WHERE s.vspeed IS NOT NULL GROUP BY 1, 2 HAVING SUM(s.vcount) > 0
"""
