"""Time-range questions over the position and statistics stores.

Each function takes the stored table and a closed range [range_start, range_end]
(text 'yyyy-MM-dd HH:mm:ss' in UTC, or datetimes) and returns one lazy plan: a
scan with the range pushed to Parquet, a partial-then-final aggregate, and for the
"which is extreme" questions a one-row aggregate joined back so that every tie is
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.bounds import in_range, parse_bound
from roadflow.functions.extremes import keep_extreme

# Digits double metrics are rounded to before ties are compared.
TIE_DIGITS = 9


def in_window(df: DataFrame, range_start, range_end):
    """The closed time-range predicate for a stored table.

    On a table partitioned by ``event_date`` the matching date range is added too, so
    only the partitions of the range are listed and read (Catalyst does not derive a
    partition predicate from one on ``time``).
    """
    cond = in_range(F.col("time"), range_start, range_end)
    if "event_date" in df.columns:
        first, last = parse_bound(range_start).date(), parse_bound(range_end).date()
        cond = cond & F.col("event_date").between(F.lit(first), F.lit(last))
    return cond


def time_range(positions: DataFrame, range_start, range_end) -> DataFrame:
    """Stored rows whose time lies in the closed range; bounds validated first."""
    return positions.where(in_window(positions, range_start, range_end))


def link_vehicle_totals(stats: DataFrame, range_start, range_end) -> DataFrame:
    """Summed vcount per link over the range; every stored document counts."""
    return (stats.where(in_window(stats, range_start, range_end) & F.col("link").isNotNull())
            .groupBy("link").agg(F.sum("vcount").cast("bigint").alias("vehicle_count")))


def link_avg_speeds(stats: DataFrame, range_start, range_end) -> DataFrame:
    """Plain mean of the per-instant mean speeds per link (not weighted by vcount)."""
    return (stats.where(in_window(stats, range_start, range_end) & F.col("link").isNotNull())
            .groupBy("link")
            .agg(F.avg("vspeed").alias("avg_speed"), F.count("vspeed").alias("samples")))


def least_used_links(stats: DataFrame, range_start, range_end) -> DataFrame:
    """Links tied for the smallest summed vehicle count in the range."""
    totals = link_vehicle_totals(stats, range_start, range_end)
    return keep_extreme(totals, "vehicle_count", largest=False)


def fastest_links(stats: DataFrame, range_start, range_end) -> DataFrame:
    """Links tied for the highest mean of per-instant mean speeds in the range."""
    rows = stats.where(in_window(stats, range_start, range_end)
                       & F.col("link").isNotNull()
                       & F.col("vspeed").isNotNull() & ~F.isnan("vspeed"))
    speeds = rows.groupBy("link").agg(F.avg("vspeed").alias("avg_speed"))
    return keep_extreme(speeds, "avg_speed", largest=True, digits=TIE_DIGITS)


def _last_row(position: str = "position"):
    """Latest time wins, a tie in time goes to the larger position; null positions never win."""
    return F.max(F.when(F.col(position).isNotNull() & F.col("time").isNotNull(),
                        F.struct(F.col("time"), F.col(position), F.col("link"))))


def route_distances(positions: DataFrame, range_start, range_end,
                    link_length: float = schemas.LINK_LENGTH) -> DataFrame:
    """Per platoon: distinct links, last position and the fixed-length route distance."""
    rows = positions.where(in_window(positions, range_start, range_end)
                           & F.col("name").isNotNull() & F.col("link").isNotNull())
    per = rows.groupBy("name").agg(
        F.count_distinct("link").alias("distinct_links"),
        _last_row().alias("_last"))
    return per.select(
        F.col("name").alias("vehicle_id"),
        F.col("distinct_links").cast("bigint").alias("distinct_links"),
        F.col("_last.position").alias("last_position"),
        (F.col("distinct_links") * F.lit(link_length)
         - (F.lit(link_length) - F.col("_last.position"))).alias("total_distance"))


def longest_routes(positions: DataFrame, range_start, range_end,
                   link_length: float = schemas.LINK_LENGTH) -> DataFrame:
    """Platoons tied for the longest 500 m-per-link distance in the range."""
    dist = route_distances(positions, range_start, range_end, link_length)
    return keep_extreme(dist.select("vehicle_id", "total_distance"), "total_distance", largest=True)


def route_distances_by_length(positions: DataFrame, links: DataFrame, range_start, range_end,
                              default_length: float = schemas.LINK_LENGTH) -> DataFrame:
    """Route distance using each link's real length; unknown links count default_length.

    ``links`` should be a (size-checked) broadcast of the network's link and length.
    """
    rows = positions.where(in_window(positions, range_start, range_end)
                           & F.col("name").isNotNull() & F.col("link").isNotNull())
    lengths = links.select(F.col("link").alias("_lk"), F.col("length").alias("_len"))
    # First per (platoon, link): each visited link meets the network once, and its own last row.
    per_link = (rows.groupBy("name", "link").agg(_last_row().alias("_last"))
                .join(lengths, F.col("link") == F.col("_lk"), "left")
                .withColumn("_len", F.coalesce("_len", F.lit(default_length))))
    per_name = per_link.groupBy("name").agg(
        F.sum("_len").alias("_sum_len"),
        F.max(F.when(F.col("_last").isNotNull(),
                     F.struct(F.col("_last.time"), F.col("_last.position"), F.col("link"), F.col("_len"))))
        .alias("_end"))
    return per_name.select(
        F.col("name").alias("vehicle_id"),
        F.col("_end.link").alias("last_link"),
        (F.col("_sum_len") - (F.col("_end._len") - F.col("_end.position"))).alias("total_distance"))


def traffic_answers(positions: DataFrame, stats: DataFrame, range_start, range_end) -> DataFrame:
    """The least used link, the fastest link and the longest route of a range, ties included,
    as (question, answer, value)."""
    def answers(question: str, winners: DataFrame, who: str, value: str) -> DataFrame:
        return winners.select(F.lit(question).alias("question"), F.col(who).cast("string").alias("answer"),
                              F.col(value).cast("double").alias("value"))

    return (answers("least_used_link", least_used_links(stats, range_start, range_end), "link", "vehicle_count")
            .unionByName(answers("fastest_link", fastest_links(stats, range_start, range_end), "link", "avg_speed"))
            .unionByName(answers("longest_route", longest_routes(positions, range_start, range_end),
                                 "vehicle_id", "total_distance")))


def check_bounds(range_start, range_end) -> None:
    """Validate both bounds eagerly (raises before any data is read)."""
    parse_bound(range_start)
    parse_bound(range_end)


# Expected-result SQL (DuckDB dialect) for the default morning-peak range, used by the tests.
_RANGE = "TIMESTAMPTZ '2026-05-04 07:00:00+00' AND TIMESTAMPTZ '2026-05-04 09:00:00+00'"

TIME_RANGE_SQL = f"""
SELECT * FROM stored_positions WHERE time BETWEEN {_RANGE}
"""

LINK_VEHICLE_TOTALS_SQL = f"""
SELECT link, CAST(SUM(vcount) AS BIGINT) AS vehicle_count
FROM stored_link_stats WHERE time BETWEEN {_RANGE} AND link IS NOT NULL GROUP BY link
"""

LINK_AVG_SPEEDS_SQL = f"""
SELECT link, AVG(vspeed) AS avg_speed, COUNT(vspeed) AS samples
FROM stored_link_stats WHERE time BETWEEN {_RANGE} AND link IS NOT NULL GROUP BY link
"""

LEAST_USED_LINKS_SQL = f"""
WITH t AS ({LINK_VEHICLE_TOTALS_SQL})
SELECT * FROM t WHERE vehicle_count = (SELECT MIN(vehicle_count) FROM t)
"""

FASTEST_LINKS_SQL = f"""
WITH s AS (
  SELECT link, AVG(vspeed) AS avg_speed FROM stored_link_stats
  WHERE time BETWEEN {_RANGE} AND link IS NOT NULL AND vspeed IS NOT NULL AND NOT isnan(vspeed)
  GROUP BY link)
SELECT * FROM s WHERE round(avg_speed, 9) = (SELECT MAX(round(avg_speed, 9)) FROM s)
"""

ROUTE_DISTANCES_SQL = f"""
WITH r AS (
  SELECT * FROM stored_positions
  WHERE time BETWEEN {_RANGE} AND name IS NOT NULL AND link IS NOT NULL),
last AS (
  SELECT name, arg_max(position, (time, position)) AS last_position
  FROM r WHERE position IS NOT NULL GROUP BY name)
SELECT r.name AS vehicle_id, COUNT(DISTINCT link) AS distinct_links, ANY_VALUE(last.last_position) AS last_position,
       COUNT(DISTINCT link) * 500 - (500 - ANY_VALUE(last.last_position)) AS total_distance
FROM r LEFT JOIN last USING (name) GROUP BY r.name
"""

LONGEST_ROUTES_SQL = f"""
WITH d AS ({ROUTE_DISTANCES_SQL})
SELECT vehicle_id, total_distance FROM d WHERE total_distance = (SELECT MAX(total_distance) FROM d)
"""

TRAFFIC_ANSWERS_SQL = f"""
SELECT 'least_used_link' AS question, link AS answer, CAST(vehicle_count AS DOUBLE) AS value FROM ({LEAST_USED_LINKS_SQL})
UNION ALL SELECT 'fastest_link', link, avg_speed FROM ({FASTEST_LINKS_SQL})
UNION ALL SELECT 'longest_route', CAST(vehicle_id AS VARCHAR), total_distance FROM ({LONGEST_ROUTES_SQL})
WHERE total_distance IS NOT NULL
"""

ROUTE_DISTANCES_BY_LENGTH_SQL = f"""
WITH r AS (
  SELECT * FROM stored_positions
  WHERE time BETWEEN {_RANGE} AND name IS NOT NULL AND link IS NOT NULL),
lens AS (
  SELECT DISTINCT r.name, r.link, COALESCE(l.length, 500) AS len
  FROM r LEFT JOIN road_links l ON l.link = r.link),
last AS (
  SELECT name, arg_max(struct_pack(link := link, position := position), (time, position)) AS lr
  FROM r WHERE position IS NOT NULL GROUP BY name)
SELECT s.name AS vehicle_id, last.lr.link AS last_link,
       s.total - (COALESCE(l.length, 500) - last.lr.position) AS total_distance
FROM (SELECT name, SUM(len) AS total FROM lens GROUP BY name) s
LEFT JOIN last USING (name)
LEFT JOIN road_links l ON l.link = last.lr.link
"""
