"""The time-range questions for every period of whole hours within a day.

Rows are summed up by hour first; what lies exactly on an hour is kept apart, since a period
includes both of its ends.  Each of a day's 300 periods then adds up its own hours, so no
period reads the stores again.  There are far more platoons than links, and most are on the
road for a short time only.  Their distances are worked out once for all periods that begin at
the same hour and see the same of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators.rangeq import TIE_DIGITS
from roadflow.session import task_count

PERIOD = ["date", "from_hour", "to_hour"]


def _hours_of_periods(spark: SparkSession) -> DataFrame:
    """For each period (first, last hour) the hours in it, and its end as an hour of its own."""
    rows = [(a, b, h, False) for b in range(1, 25) for a in range(b) for h in range(a, b)]
    rows += [(a, b, b, True) for b in range(1, 25) for a in range(b)]
    return spark.createDataFrame(rows, "from_hour int, to_hour int, hour int, at_end boolean")


def _by_hour(rows: DataFrame, *keys: str) -> tuple[DataFrame, list[str]]:
    """Rows with the day, the hour and whether they lie exactly on it, and the grouping by these."""
    hour = F.date_trunc("hour", "time")
    return (rows.withColumns({"date": F.to_date("time"), "hour": F.hour("time"), "on_hour": F.col("time") == hour}),
            [*keys, "date", "hour", "on_hour"])


def _in_periods(cells: DataFrame) -> DataFrame:
    """Hourly sums repeated for each period that they are part of."""
    # What lies on an hour also ends the periods before it; midnight ends those of the day before.
    midnight = F.col("hour") == 0
    end = F.struct(F.when(midnight, F.date_sub("date", 1)).otherwise(F.col("date")).alias("date"),
                   F.when(midnight, 24).otherwise(F.col("hour")).alias("hour"), F.lit(True).alias("at_end"))
    own = F.struct("date", "hour", F.lit(False).alias("at_end"))
    placed = cells.withColumn("_at", F.explode(F.when(F.col("on_hour"), F.array(own, end)).otherwise(F.array(own))))
    # 2,900 rows, whatever the data.
    return (placed.drop("date", "hour", "on_hour").select("*", "_at.*").drop("_at")
            .join(F.broadcast(_hours_of_periods(cells.sparkSession)), ["hour", "at_end"]))


def _distances(cells: DataFrame, link_length: float) -> DataFrame:
    """Distance of each platoon in every period that sees it."""
    # A day has 49 steps: hour h itself is 2h, what follows it 2h + 1, and the next midnight 48.
    own = F.struct("date", (2 * F.col("hour") + F.when(F.col("on_hour"), 0).otherwise(1)).alias("step"))
    day_before = F.struct(F.date_sub("date", 1).alias("date"), F.lit(48).alias("step"))
    midnight = F.col("on_hour") & (F.col("hour") == 0)
    placed = (cells.withColumn("_at", F.explode(F.when(midnight, F.array(own, day_before)).otherwise(F.array(own))))
              .select("name", "link", "last", "_at.*"))
    # A link counts where a period sees it first: it is new to those that begin after its step before.
    on_link = Window.partitionBy("name", "date", "link").orderBy("step")
    steps = (placed.withColumn("before", F.lag("step", 1, -1).over(on_link))
             .groupBy("name", "date", "step", "before").agg(F.count("*").alias("links"), F.max("last").alias("last")))
    new = F.when(F.col("before") < 2 * F.col("from_hour"), F.col("links")).otherwise(0)
    so_far = Window.partitionBy("name", "date", "from_hour").orderBy("step")
    return (steps.withColumn("from_hour", F.explode(F.expr("sequence(0, least(23, int(step div 2)))")))
            .groupBy("name", "date", "from_hour", "step").agg(F.sum(new).alias("links"), F.max("last").alias("last"))
            .select("name", "date", "from_hour", F.sum("links").over(so_far).alias("links"),
                    F.max("last").over(so_far).alias("last"),
                    F.greatest(F.col("from_hour") + 1, F.ceil(F.col("step") / 2).cast("int")).alias("first"),
                    (F.ceil(F.lead("step", 1, 49).over(so_far) / 2).cast("int") - 1).alias("until"))
            # The distance stays the same until the platoon is seen again.
            .where("first <= until").withColumn("to_hour", F.explode(F.sequence("first", "until")))
            .withColumn("distance", F.col("links") * link_length - (link_length - F.col("last.position"))))


def _winners(scores: DataFrame, question: str, who: str, value: str, largest: bool, digits: int | None = None) -> DataFrame:
    """Per period, every row with the extreme value."""
    shown = scores.where(F.col(value).isNotNull())
    rank = F.col(value) if digits is None else F.round(value, digits)
    best = shown.groupBy(*PERIOD).agg((F.max if largest else F.min)(rank).alias("_best"))
    start = F.to_timestamp("date")
    # The best values are 300 rows a day.
    return (shown.join(F.broadcast(best), PERIOD).where(rank == F.col("_best"))
            .select(F.timestamp_add("HOUR", F.col("from_hour"), start).alias("range_start"),
                    F.timestamp_add("HOUR", F.col("to_hour"), start).alias("range_end"), F.lit(question).alias("question"),
                    F.col(who).cast("string").alias("answer"), F.col(value).cast("double").alias("value")))


def answers_for_periods(positions: DataFrame, stats: DataFrame, link_length: float = schemas.LINK_LENGTH) -> DataFrame:
    """Least used link, fastest link and longest route of every period, ties included."""
    timed, keys = _by_hour(stats.where("time is not null and link is not null"), "link")
    speed = F.when(~F.isnan("vspeed"), F.col("vspeed"))
    links = (_in_periods(timed.groupBy(*keys).agg(F.sum("vcount").alias("vehicles"), F.sum(speed).alias("speeds"),
                                                  F.count(speed).alias("samples")))
             .groupBy(*PERIOD, "link").agg(F.sum("vehicles").alias("vehicle_count"),
                                           F.try_divide(F.sum("speeds"), F.sum("samples")).alias("avg_speed")))
    timed, keys = _by_hour(positions.where("time is not null and name is not null and link is not null"), "name", "link")
    last = F.max(F.when(F.col("position").isNotNull(), F.struct("time", "position"))).alias("last")
    # One shuffle by name serves all that follows.
    routes = _distances(timed.groupBy(*keys).agg(last).repartition(task_count(positions), "name"), link_length)
    return (_winners(links, "least_used_link", "link", "vehicle_count", largest=False)
            .unionByName(_winners(links, "fastest_link", "link", "avg_speed", True, TIE_DIGITS))
            .unionByName(_winners(routes, "longest_route", "name", "distance", True)))


# Expected-result SQL (DuckDB dialect): every period asked on its own.
ANSWERS_FOR_EVERY_PERIOD_SQL = """
WITH days AS (
  SELECT DISTINCT unnest([date_trunc('day', time), date_trunc('day', time - INTERVAL 1 SECOND)]) AS day
  FROM (SELECT time FROM stored_link_stats UNION ALL SELECT time FROM stored_positions) WHERE time IS NOT NULL),
periods AS (
  SELECT day + to_hours(CAST(a AS INT)) AS range_start, day + to_hours(CAST(b AS INT)) AS range_end
  FROM days, range(0, 24) x(a), range(1, 25) y(b) WHERE a < b),
links AS (
  SELECT range_start, range_end, link, SUM(vcount) AS n, AVG(vspeed) FILTER (WHERE NOT isnan(vspeed)) AS v
  FROM stored_link_stats JOIN periods ON time BETWEEN range_start AND range_end WHERE link IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT range_start, range_end, name, COUNT(DISTINCT link) * 500 - (500 - arg_max(position, (time, position))
           FILTER (WHERE position IS NOT NULL)) AS d
  FROM stored_positions JOIN periods ON time BETWEEN range_start AND range_end
  WHERE name IS NOT NULL AND link IS NOT NULL GROUP BY ALL)
SELECT range_start, range_end, 'least_used_link' AS question, link AS answer, CAST(n AS DOUBLE) AS value
FROM links QUALIFY n = MIN(n) OVER (PARTITION BY range_start, range_end)
UNION ALL
SELECT range_start, range_end, 'fastest_link', link, v
FROM links WHERE v IS NOT NULL QUALIFY round(v, 9) = MAX(round(v, 9)) OVER (PARTITION BY range_start, range_end)
UNION ALL
SELECT range_start, range_end, 'longest_route', CAST(name AS VARCHAR), d
FROM seen WHERE d IS NOT NULL QUALIFY d = MAX(d) OVER (PARTITION BY range_start, range_end)
"""
