"""Repairs of the trajectory log: misspelt and missing links, missing platoon sizes.

Only what other rows prove is filled in; measurements are never invented.  All steps work on
one platoon at a time, whose rows are bounded by the ticks of its trip, and share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators.trips import TRIPS_CTE
from roadflow.session import task_count


def _loose(link: Column) -> Column:
    """Link texts that differ in case and outer blanks only are equal in this form."""
    return F.lower(F.trim(link))


def valid_links(links: DataFrame) -> DataFrame:
    """Every link text a log row may hold, grouped by its loose form."""
    spark = links.sparkSession
    names = links.select("link").unionByName(spark.createDataFrame([(s,) for s in schemas.SENTINELS], "link string"))
    return names.groupBy(_loose(F.col("link")).alias("_loose")).agg(F.collect_set("link").alias("_valid"))


def repair_log(log: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct log rows with repaired ``link`` and ``dn``, and whether either changed.

    A link text becomes the valid one that it equals but for case and outer blanks (the
    smallest if there are several).  A missing link is filled if the platoon's nearest
    earlier and nearest later rows with a link, all of them where several share a time, are
    on the same one.  A missing size is the platoon's largest known one.

    ``valid`` is what :func:`valid_links` returns, size-checked."""
    rows = log.repartition(task_count(log), "name").dropDuplicates()
    rows = rows.join(valid, _loose(F.col("link")) == F.col("_loose"), "left")
    spelt = F.when(F.col("_valid").isNull() | F.array_contains("_valid", F.col("link")), F.col("link")) \
        .otherwise(F.array_min("_valid"))
    platoon = Window.partitionBy("name")
    # Rows that share a time are one step: what lies strictly before or after it counts.
    rows = (rows.withColumn("_link", spelt)
            .withColumn("_step", F.dense_rank().over(platoon.orderBy("t")))
            .withColumn("_back", -F.col("_step")))
    until = (Window.unboundedPreceding, -1)
    at_step = Window.partitionBy("name", "_step")
    # The nearest step with a link, as (step, smallest link, largest link).
    step = F.when(F.min("_link").over(at_step).isNotNull(),
                  F.struct("_step", F.min("_link").over(at_step).alias("low"), F.max("_link").over(at_step).alias("high")))
    rows = rows.withColumn("_seen", step)
    before = F.max("_seen").over(platoon.orderBy("_step").rangeBetween(*until))
    after = F.min("_seen").over(platoon.orderBy("_back").rangeBetween(*until))
    rows = rows.withColumn("_before", before).withColumn("_after", after)
    between = F.when((F.col("_before.low") == F.col("_before.high")) & (F.col("_after.low") == F.col("_after.high"))
                     & (F.col("_before.low") == F.col("_after.low")), F.col("_before.low"))
    link = F.coalesce("_link", between)
    dn = F.coalesce("dn", F.max("dn").over(platoon))
    fixed = rows.select("*", link.alias("_new_link"), dn.alias("_new_dn"))
    new = {"link": F.col("_new_link"), "dn": F.col("_new_dn")}
    same = F.col("link").eqNullSafe(F.col("_new_link")) & F.col("dn").eqNullSafe(F.col("_new_dn"))
    return fixed.select(*(new.get(c, F.col(c)).alias(c) for c in schemas.LOG_COLUMNS), (~same).alias("repaired"))


def with_usable(repaired: DataFrame, valid: DataFrame) -> DataFrame:
    """Repaired rows with ``usable``: on a valid link and not before the day began."""
    rows = repaired.join(valid, _loose(F.col("link")) == F.col("_loose"), "left")
    on_valid = F.coalesce(F.array_contains("_valid", F.col("link")), F.lit(False))
    return rows.withColumn("usable", on_valid & (F.col("t") >= 0)).drop("_loose", "_valid")


# Expected-result SQL (DuckDB dialect) for the repaired log and the trips of its usable rows.
REPAIRED_CTE = """valid AS (
  SELECT link FROM road_links UNION SELECT 'waiting_at_origin_node' UNION SELECT 'trip_end'),
spelt AS (
  SELECT d.* EXCLUDE (link), link AS was, CASE WHEN link IN (SELECT link FROM valid) THEN link ELSE COALESCE(
           (SELECT MIN(v.link) FROM valid v WHERE lower(v.link) = lower(trim(d.link))), link) END AS link
  FROM (SELECT DISTINCT * FROM trajectory_log) d),
ticks AS (
  SELECT name, t, MIN(link) AS low, MAX(link) AS high FROM spelt WHERE link IS NOT NULL GROUP BY name, t),
gaps AS (SELECT DISTINCT name, t FROM spelt WHERE link IS NULL),
filled AS (
  SELECT g.name, g.t, b.low FROM gaps g
  JOIN ticks b ON b.name = g.name AND b.t = (SELECT MAX(t) FROM ticks x WHERE x.name = g.name AND x.t < g.t)
  JOIN ticks a ON a.name = g.name AND a.t = (SELECT MIN(t) FROM ticks x WHERE x.name = g.name AND x.t > g.t)
  WHERE b.low = b.high AND a.low = a.high AND a.low = b.low),
sizes AS (SELECT name, MAX(dn) AS largest FROM trajectory_log GROUP BY name),
repaired AS (
  SELECT s.name, COALESCE(s.dn, z.largest) AS dn, s.orig, s.dest, s.t, COALESCE(s.link, f.low) AS link, s.x, s.s, s.v,
         COALESCE(s.link, f.low) IS DISTINCT FROM s.was OR COALESCE(s.dn, z.largest) IS DISTINCT FROM s.dn AS repaired
  FROM spelt s LEFT JOIN filled f ON f.name = s.name AND f.t = s.t LEFT JOIN sizes z ON z.name = s.name)"""

REPAIR_TRAJECTORY_LOG_SQL = "WITH " + REPAIRED_CTE + "\nSELECT * FROM repaired"

# The trip query reads the usable rows in place of the log.
DAILY_LOG_LOAD_SQL = "WITH " + REPAIRED_CTE + """,
usable AS (SELECT * EXCLUDE (repaired) FROM repaired WHERE t >= 0 AND link IN (SELECT link FROM valid)),
""" + TRIPS_CTE.replace("FROM trajectory_log", "FROM usable") + "\nSELECT * FROM trips"
