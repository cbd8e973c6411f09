"""Visits and trips reconstructed from the trajectory log.

A platoon's rows are ordered by t, then waiting rows before on-link rows before
``trip_end`` rows, then link text.  A *visit* is a maximal run of consecutive on-link
rows on one link; it ends at the t of the platoon's next row and is open when there
is none.  A *trip* spans a platoon's rows and is complete at its first ``trip_end``.

The log is hash-partitioned by platoon once; de-duplication, the per-platoon window
and the per-visit and per-trip aggregates all reuse that partitioning, so the whole
chain costs one shuffle.  A platoon's rows are bounded by the ticks of its trip, so
no window partition grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schemas


def on_link(link: Column) -> Column:
    """True for rows on a real link (not a sentinel, not null)."""
    return link.isNotNull() & ~link.isin(*schemas.SENTINELS)


def clean_log(log: DataFrame, key: str = "name") -> DataFrame:
    """Exact duplicate rows count once; rows with a null link are dropped.

    The rows are hash-partitioned by ``key`` and de-duplicated within that partitioning,
    so steps keyed by it downstream (per platoon by default, per instant for the network
    frames) need no further shuffle.
    """
    return (log.where(F.col("link").isNotNull())
            .repartition(key)
            .dropDuplicates())


def _kind_order(link: Column) -> Column:
    return (F.when(link == schemas.WAITING, F.lit(0))
            .when(link == schemas.TRIP_END, F.lit(2))
            .otherwise(F.lit(1)))


def ordered_rows(clean: DataFrame) -> DataFrame:
    """Clean log rows with their visit number and the t of the platoon's next row.

    Adds ``visit_no`` (null on sentinel rows), ``next_t``, ``visit_start`` and
    ``run_end`` (first and last row of its visit) and ``platoon_dn`` (largest non-null
    dn of the platoon).
    """
    link = F.col("link")
    # Order by plain columns only, so every window below shares one sort.
    order = Window.partitionBy("name").orderBy("t", "_kind", "link", "x", "v")
    whole = Window.partitionBy("name")
    rows = (clean
            .withColumn("_kind", _kind_order(link))
            .withColumn("_on", on_link(link))
            .withColumn("_prev_link", F.lag("link").over(order))
            .withColumn("_next_link", F.lead("link").over(order))
            .withColumn("next_t", F.lead("t").over(order))
            .withColumn("platoon_dn", F.max("dn").over(whole)))
    prev_on = F.col("_prev_link").isNotNull() & on_link(F.col("_prev_link"))
    next_on = F.col("_next_link").isNotNull() & on_link(F.col("_next_link"))
    starts = F.col("_on") & ~(prev_on & (F.col("_prev_link") == link))
    rows = (rows
            .withColumn("_start", starts.cast("int"))
            .withColumn("run_end", F.col("_on") & ~(next_on & (F.col("_next_link") == link)))
            .withColumn("visit_no", F.when(F.col("_on"), F.sum("_start").over(
                order.rowsBetween(Window.unboundedPreceding, 0))).cast("int")))
    return (rows.withColumn("visit_start", F.col("_start") == 1)
            .drop("_kind", "_on", "_prev_link", "_next_link", "_start"))


def link_visits(clean: DataFrame) -> DataFrame:
    """One row per visit: name, visit_no, link, entry_t, exit_t, travel_time, dn."""
    rows = ordered_rows(clean).where(F.col("visit_no").isNotNull())
    # Grouping by (name, visit_no, link) is satisfied by the platoon partitioning: no
    # shuffle; a visit has one link, and only its last row carries the exit time.
    visits = rows.groupBy("name", "visit_no", "link").agg(
        F.min("t").alias("entry_t"),
        F.max(F.when(F.col("run_end"), F.col("next_t"))).alias("exit_t"),
        F.max("platoon_dn").alias("dn"))
    return visits.select(
        "name", "visit_no", "link", "entry_t", "exit_t",
        (F.col("exit_t") - F.col("entry_t")).alias("travel_time"),
        "dn")


def trip_table(clean: DataFrame, links: DataFrame) -> DataFrame:
    """One row per platoon trip with travel, free-flow and delay times.

    ``links`` is the (broadcast) network with link, length and free_flow_speed.  Each
    visit's first row picks up its link's free-flow time through the broadcast join,
    so the trip aggregate runs on the same platoon partitioning as the visits: the log
    is shuffled once.
    """
    is_end = F.col("link") == schemas.TRIP_END
    fft = links.select(F.col("link").alias("_lk"),
                       (F.col("length") / F.col("free_flow_speed")).alias("_fft"))
    rows = ordered_rows(clean)
    rows = rows.join(fft, (rows["link"] == fft["_lk"]) & rows["visit_start"], "left")
    trips = rows.groupBy("name").agg(
        F.min("orig").alias("orig"),
        F.min("dest").alias("dest"),
        F.max("dn").alias("dn"),
        F.min("t").alias("departure_t"),
        F.max(is_end).alias("completed"),
        F.min(F.when(is_end, F.col("t"))).alias("arrival_t"),
        F.count_if(F.col("visit_start")).alias("_visits"),
        F.count_if(F.col("visit_start") & F.col("_lk").isNull()).alias("_unmatched"),
        F.sum("_fft").alias("_fft_sum"))
    travel = F.when(F.col("completed"), F.col("arrival_t") - F.col("departure_t"))
    # No visit: free-flow time 0.  A visit on a link missing from the network: unknown.
    free_flow = (F.when(F.col("_visits") == 0, F.lit(0.0))
                 .when(F.col("_unmatched") > 0, F.lit(None).cast("double"))
                 .otherwise(F.col("_fft_sum")))
    return trips.select(
        "name", "orig", "dest", "dn", "departure_t", "arrival_t", "completed",
        travel.alias("travel_time"),
        free_flow.alias("free_flow_time"),
        (travel - free_flow).alias("delay"))


# Expected-result SQL (DuckDB dialect) for visits and trips, used by the tests.
CLEAN_LOG_CTE = "clean AS (SELECT DISTINCT * FROM trajectory_log WHERE link IS NOT NULL)"
_ONLINK = "({c} IS NOT NULL AND {c} NOT IN ('waiting_at_origin_node', 'trip_end'))"
VISIT_ROWS_CTE = CLEAN_LOG_CTE + """,
ordered AS (
  SELECT *, """ + _ONLINK.format(c="link") + """ AS onl,
         lag(link) OVER w AS pl, lead(link) OVER w AS nl, lead(t) OVER w AS next_t,
         MAX(dn) OVER (PARTITION BY name) AS pdn, row_number() OVER w AS rn
  FROM clean
  WINDOW w AS (PARTITION BY name ORDER BY t,
               CASE link WHEN 'waiting_at_origin_node' THEN 0 WHEN 'trip_end' THEN 2 ELSE 1 END, link, x, v)),
marked AS (
  SELECT *, CASE WHEN onl AND NOT (""" + _ONLINK.format(c="pl") + """ AND pl = link) THEN 1 ELSE 0 END AS st,
         onl AND NOT (""" + _ONLINK.format(c="nl") + """ AND nl = link) AS run_end
  FROM ordered),
visit_rows AS (
  SELECT *, CASE WHEN onl THEN SUM(st) OVER (PARTITION BY name ORDER BY rn ROWS UNBOUNDED PRECEDING) END
         AS visit_no FROM marked),
visits AS (
  SELECT name, CAST(visit_no AS INT) AS visit_no, ANY_VALUE(link) AS link, MIN(t) AS entry_t,
         MAX(CASE WHEN run_end THEN next_t END) AS exit_t,
         MAX(CASE WHEN run_end THEN next_t END) - MIN(t) AS travel_time, MAX(pdn) AS dn
  FROM visit_rows WHERE visit_no IS NOT NULL GROUP BY name, visit_no)"""

LINK_VISITS_SQL = "WITH " + VISIT_ROWS_CTE + "\nSELECT * FROM visits"

TRIPS_CTE = VISIT_ROWS_CTE + """,
trip_rows AS (
  SELECT name, MIN(orig) AS orig, MIN(dest) AS dest, MAX(dn) AS dn, MIN(t) AS departure_t,
         BOOL_OR(link = 'trip_end') AS completed, MIN(CASE WHEN link = 'trip_end' THEN t END) AS arrival_t
  FROM clean GROUP BY name),
free AS (
  SELECT v.name, COUNT(*) FILTER (WHERE l.link IS NULL) AS unmatched, SUM(l.length / l.free_flow_speed) AS fft
  FROM visits v LEFT JOIN road_links l ON l.link = v.link GROUP BY v.name),
trips AS (
  SELECT name, orig, dest, dn, departure_t, arrival_t, completed,
         CASE WHEN completed THEN arrival_t - departure_t END AS travel_time,
         CASE WHEN f.name IS NULL THEN 0.0 WHEN unmatched > 0 THEN NULL ELSE fft END AS free_flow_time,
         CASE WHEN completed THEN arrival_t - departure_t END
           - CASE WHEN f.name IS NULL THEN 0.0 WHEN unmatched > 0 THEN NULL ELSE fft END AS delay
  FROM trip_rows LEFT JOIN free f USING (name))"""

TRIP_TABLE_SQL = "WITH " + TRIPS_CTE + "\nSELECT * FROM trips"
