"""Jobs over the position and statistics stores (time-range questions and reports).

Every job takes ``(spark, tables_dir)`` plus keyword parameters with working
defaults, reads the tables it needs from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.codec import result_message
from roadflow.operators import periods, rangeq, stores
from roadflow.session import dimension, work_dir
from roadflow.sources import keyed, tables

# Default closed range of the range questions: the morning peak of the stored day, UTC.
RANGE_START = "2026-05-04 07:00:00"
RANGE_END = "2026-05-04 09:00:00"


def time_range(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
               range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.time_range(tables.read_stored_positions(spark, tables_dir), range_start, range_end)


def link_vehicle_totals(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                        range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.link_vehicle_totals(tables.read_stored_link_stats(spark, tables_dir), range_start, range_end)


def link_avg_speeds(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                    range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.link_avg_speeds(tables.read_stored_link_stats(spark, tables_dir), range_start, range_end)


def least_used_links(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                     range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.least_used_links(tables.read_stored_link_stats(spark, tables_dir), range_start, range_end)


def fastest_links(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                  range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.fastest_links(tables.read_stored_link_stats(spark, tables_dir), range_start, range_end)


def route_distances(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                    range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.route_distances(tables.read_stored_positions(spark, tables_dir), range_start, range_end)


def longest_routes(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                   range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    return rangeq.longest_routes(tables.read_stored_positions(spark, tables_dir), range_start, range_end)


def answers_for_every_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three time-range questions for every period of whole hours of each day, to look up."""
    return periods.answers_for_periods(tables.read_stored_positions(spark, tables_dir),
                                       tables.read_stored_link_stats(spark, tables_dir))


def route_distances_by_length(spark: SparkSession, tables_dir: str, range_start=RANGE_START,
                              range_end=RANGE_END) -> DataFrame:
    rangeq.check_bounds(range_start, range_end)
    links = dimension(tables.read_links(spark, tables_dir))
    return rangeq.route_distances_by_length(tables.read_stored_positions(spark, tables_dir), links,
                                            range_start, range_end)


def link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch per (link, time) statistics recomputed from the position store."""
    return stores.batch_link_stats(tables.read_stored_positions(spark, tables_dir))


def dedupe_stored_positions(spark: SparkSession, tables_dir: str, target: str | None = None,
                            batch_id: int | None = None) -> DataFrame:
    """Merge the position store into a table keyed on (name, time); rows without either
    are set aside in ``<target>-set-aside``.

    Without a ``batch_id`` (as in the other upserts) the input's content names the batch, so
    new input adds to the table and repeated input changes nothing."""
    target = target or work_dir(spark, "positions-by-key")
    positions = tables.read_stored_positions(spark, tables_dir)
    batch_id = keyed.content_id(positions) if batch_id is None else batch_id
    keyed.write_batch(stores.dedupe_positions(positions), target, batch_id)
    aside = positions.where(F.col("name").isNull() | F.col("time").isNull())
    keyed.write_batch(aside, target + "-set-aside", batch_id)
    merged = keyed.read_batches(spark, target, schemas.STORED_POSITION).drop("batch_id")
    return stores.dedupe_positions(merged)


def upsert_link_stats(spark: SparkSession, tables_dir: str, target: str | None = None,
                      batch_id: int | None = None) -> DataFrame:
    """Merge statistics documents keyed on (link, time): copies once, writers summed."""
    target = target or work_dir(spark, "link-stats-by-key")
    docs = (tables.read_stored_link_stats(spark, tables_dir).where(F.col("link").isNotNull())
            .select("link", "time", "vcount", "vspeed").distinct())
    keyed.write_batch(docs, target, keyed.content_id(docs) if batch_id is None else batch_id)
    return stores.merge_link_stats(keyed.read_batches(spark, target, schemas.LINK_STATS).drop("batch_id"))


def platoon_latest_state(spark: SparkSession, tables_dir: str, target: str | None = None,
                         batch_id: int | None = None) -> DataFrame:
    """Current state per platoon, kept in a table upserted by platoon."""
    target = target or work_dir(spark, "platoon-state")
    positions = tables.read_stored_positions(spark, tables_dir)
    state = stores.latest_state(positions)
    keyed.write_batch(state, target, keyed.content_id(positions) if batch_id is None else batch_id)
    return merge_platoon_states(keyed.read_batches(spark, target, state.schema))


def merge_platoon_states(batches: DataFrame) -> DataFrame:
    """Reduce per-batch platoon states: the latest row wins, observations add up."""
    best = batches.groupBy("name").agg(
        F.max(F.struct(F.col("time"), F.col("position").isNotNull().alias("_has"), F.col("position"),
                       F.col("link"), F.col("speed"))).alias("_s"),
        F.sum("observations").cast("bigint").alias("observations"))
    return best.select("name", F.col("_s.time").alias("time"), F.col("_s.link").alias("link"),
                       F.col("_s.position").alias("position"), F.col("_s.speed").alias("speed"),
                       "observations")


def stream_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.reconcile(tables.read_stored_link_stats(spark, tables_dir),
                            tables.read_stored_positions(spark, tables_dir))


def position_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.position_gaps(tables.read_stored_positions(spark, tables_dir))


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.speed_outliers(tables.read_stored_link_stats(spark, tables_dir))


def speeding_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.speeding(tables.read_stored_positions(spark, tables_dir),
                           dimension(tables.read_links(spark, tables_dir)))


def hourly_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.hourly_link_report(tables.read_stored_positions(spark, tables_dir),
                                     dimension(tables.read_links(spark, tables_dir)))


def busiest_links_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return stores.busiest_links_per_hour(tables.read_stored_positions(spark, tables_dir), k)


def slowest_links_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.slowest_links_per_hour(tables.read_stored_link_stats(spark, tables_dir))


def link_congestion_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.link_congestion_index(tables.read_stored_link_stats(spark, tables_dir),
                                        dimension(tables.read_links(spark, tables_dir)))


def approx_link_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.approx_speed_quantiles(tables.read_stored_positions(spark, tables_dir))


def approx_distinct_platoons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.approx_distinct_platoons(tables.read_stored_positions(spark, tables_dir))


def result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored link statistics as keyed JSON result messages, one per stored document."""
    return result_message(tables.read_stored_link_stats(spark, tables_dir))
