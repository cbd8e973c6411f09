"""Jobs over the trajectory log: replay, validation, visits, trips and reports.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with working
defaults.  Jobs that must leave tables behind (CSV exports, clean and quarantine
tables) write them under ``out_dir``, by default a new folder below the session's
shared checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import junctions, logstats, quality, repair, replay, reports, trips
from roadflow.session import dimension, work_dir
from roadflow.sources import bucketed, csvlog, tables, topic


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.clean_log(tables.read_log(spark, tables_dir))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension(tables.read_links(spark, tables_dir))


def sort_trajectory_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order the log by t then name and export it as a headed CSV folder."""
    out_dir = out_dir or work_dir(spark, "sorted-log")
    csvlog.write_log_csv(replay.sort_log(tables.read_log(spark, tables_dir)), out_dir)
    return replay.sort_log(csvlog.read_log_csv(spark, out_dir))


def log_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log as headed CSV and read it back under the fixed schema."""
    out_dir = out_dir or work_dir(spark, "log-csv")
    csvlog.write_log_csv(tables.read_log(spark, tables_dir), out_dir)
    return csvlog.read_log_csv(spark, out_dir)


def log_head(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return replay.log_head(tables.read_log(spark, tables_dir), n)


def tick_slice(spark: SparkSession, tables_dir: str, tick: float = 28800) -> DataFrame:
    return replay.tick_slice(tables.read_log(spark, tables_dir), tick)


def log_to_positions(spark: SparkSession, tables_dir: str, start=replay.LOG_START) -> DataFrame:
    return replay.to_positions(tables.read_log(spark, tables_dir), start)


def encode_position_messages(spark: SparkSession, tables_dir: str, start=replay.LOG_START) -> DataFrame:
    return replay.encode_messages(tables.read_log(spark, tables_dir), start)


def replay_positions(spark: SparkSession, tables_dir: str, start=replay.LOG_START,
                     step: float = schemas.STEP_SECONDS, out_dir: str | None = None) -> DataFrame:
    """Publish the log's on-grid, on-link rows as position messages, tick by tick.

    The messages are range-sorted by tick and written to a file-backed topic whose part
    files follow tick order; what this replay sent is returned in sending order.  Each replay
    has a folder of its own in the topic, so it can be sent into one that is in use.
    """
    out_dir = f"{out_dir or work_dir(spark, 'replayed-topic')}/replay={uuid.uuid4().hex}"
    sent = replay.replay(tables.read_log(spark, tables_dir), start, step)
    topic.publish(sent.select(F.lit(None).cast("binary").alias("key"), "value", "tick"), out_dir,
                  extra=("tick",))
    published = spark.read.schema("key binary, value binary, tick double").parquet(out_dir)
    return (published.select("tick", F.col("value").cast("string").alias("value"))
            .orderBy("tick", "value"))


def replay_idle_cutoff(spark: SparkSession, tables_dir: str, step: float = schemas.STEP_SECONDS,
                       max_idle: int = 5) -> DataFrame:
    return replay.idle_cutoff(tables.read_log(spark, tables_dir), step, max_idle)


def log_link_stats(spark: SparkSession, tables_dir: str, start=replay.LOG_START) -> DataFrame:
    return replay.log_link_stats(tables.read_log(spark, tables_dir), start)


def validate_trajectory_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into a clean table and a quarantine table; return the quarantine."""
    out_dir = out_dir or work_dir(spark, "log-validation")
    checked = quality.log_reason(_links(spark, tables_dir), tables.read_log(spark, tables_dir))
    checked = checked.withColumn("_ok", F.col("reason").isNull())
    # One pass over the log writes both tables, split by a partition column.
    checked.write.mode("overwrite").partitionBy("_ok").parquet(out_dir)
    return spark.read.schema(checked.schema).parquet(out_dir).where(~F.col("_ok")).drop("_ok")


def unknown_link_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_link_names(tables.read_log(spark, tables_dir), _links(spark, tables_dir))


def _repaired(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The repaired log and the links it may name."""
    valid = dimension(repair.valid_links(tables.read_links(spark, tables_dir)))
    return repair.repair_log(tables.read_log(spark, tables_dir), valid), valid


def repair_trajectory_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with misspelt and missing links and missing platoon sizes repaired."""
    return _repaired(spark, tables_dir)[0]


def daily_log_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   log_table: str | None = None) -> DataFrame:
    """Load a day's log into a clean store and return its trips.

    The log is repaired; rows that stay unusable go to ``quarantine``.  The others become the
    catalog table ``log_table`` (a new name if none is given), bucketed by platoon: visits and
    trips are built on it without a shuffle, and one platoon's rows are read alone.  ``visits``,
    ``trips``, ``link_summary`` and ``od_summary`` are stored beside it below ``out_dir``."""
    out_dir = out_dir or work_dir(spark, "daily-log")
    repaired, valid = _repaired(spark, tables_dir)
    checked = repair.with_usable(repaired, valid)
    # One pass repairs the log; the partition column then keeps its two parts apart.
    checked.write.partitionBy("usable").parquet(f"{out_dir}/repaired")
    stored = spark.read.schema(checked.schema).parquet(f"{out_dir}/repaired")
    stored.where(~F.col("usable")).drop("usable").write.parquet(f"{out_dir}/quarantine")
    log_table = log_table or "roadflow_" + out_dir.rsplit("/", 1)[-1].replace("-", "_")
    clean = bucketed.write_bucketed(stored.where("usable").select(*schemas.LOG_COLUMNS), log_table,
                                    f"{out_dir}/log", "name", "t")
    links = _links(spark, tables_dir)
    trips.link_visits(clean).write.parquet(f"{out_dir}/visits")
    trips.trip_table(clean, links).write.parquet(f"{out_dir}/trips")
    loaded = spark.read.parquet(f"{out_dir}/trips")
    reports.link_summary(clean, links).write.parquet(f"{out_dir}/link_summary")
    reports.od_summary(loaded).write.parquet(f"{out_dir}/od_summary")
    return loaded


def link_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.link_visits(_clean(spark, tables_dir))


def trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_table(_clean(spark, tables_dir), _links(spark, tables_dir))


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.network_summary(trip_table(spark, tables_dir))


def link_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.link_summary(_clean(spark, tables_dir), _links(spark, tables_dir))


def link_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.link_demand(link_summary(spark, tables_dir))


def link_traffic_state(spark: SparkSession, tables_dir: str, dt: float = 120.0, dx: float = 100.0) -> DataFrame:
    return reports.traffic_cells(_clean(spark, tables_dir), dt, dx)


def od_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.od_summary(trip_table(spark, tables_dir))


def vehicle_log(spark: SparkSession, tables_dir: str, names: int | list[int] | None = None) -> DataFrame:
    return reports.vehicle_log(_clean(spark, tables_dir), [names] if isinstance(names, int) else names)


def network_frames(spark: SparkSession, tables_dir: str, every: float = 60.0) -> DataFrame:
    clean = trips.clean_log(tables.read_log(spark, tables_dir), key="t")
    return reports.network_frames(clean, _links(spark, tables_dir), every)


def sampled_traces(spark: SparkSession, tables_dir: str, ratio: float = 0.3, length: int = 5) -> DataFrame:
    return reports.sampled_traces(_clean(spark, tables_dir), _links(spark, tables_dir), ratio, length)


def link_travel_time_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.link_travel_time_reliability(link_visits(spark, tables_dir))


def network_hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.network_hourly_kpis(_clean(spark, tables_dir))


def turning_movement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.turning_movements(link_visits(spark, tables_dir), _links(spark, tables_dir))


def stalled_platoons(spark: SparkSession, tables_dir: str, min_ticks: int = 2) -> DataFrame:
    return logstats.stalled_platoons(_clean(spark, tables_dir), min_ticks)


def link_queue_lengths(spark: SparkSession, tables_dir: str, stop_speed: float = 2.0) -> DataFrame:
    return logstats.link_queue_lengths(_clean(spark, tables_dir), _links(spark, tables_dir), stop_speed)


def link_spillback_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes in which a link's queue reached back to the junction before it."""
    return junctions.spillback_episodes(_clean(spark, tables_dir), _links(spark, tables_dir))


def signal_green_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green times by demand, in place of fixed equal ones, per junction and hour."""
    return junctions.green_split(link_visits(spark, tables_dir), _links(spark, tables_dir))


def link_capacity_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.link_capacity_estimate(link_traffic_state(spark, tables_dir))


def od_hourly_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.od_hourly_matrix(trip_table(spark, tables_dir))


def od_route_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return logstats.od_route_choice(trips.trip_table(clean, _links(spark, tables_dir)),
                                    trips.link_visits(clean))


def od_travel_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.od_travel_time_percentiles(trip_table(spark, tables_dir))


def link_volume_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.link_volume_15min(link_visits(spark, tables_dir))


def headway_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.headway_stats(_clean(spark, tables_dir))


def link_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link and hour: peak cell density against jam density times lanes."""
    return logstats.link_saturation(link_traffic_state(spark, tables_dir), _links(spark, tables_dir))


def signal_group_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay of closed visits over free-flow time, per signal group and entry hour."""
    return logstats.signal_group_delay(link_visits(spark, tables_dir), _links(spark, tables_dir))


def link_fundamental_diagram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link, fitted free-flow speed and jam density from the time-space cells."""
    return logstats.fundamental_diagram(link_traffic_state(spark, tables_dir))


def od_demand_profile(spark: SparkSession, tables_dir: str, interval: float = 900.0) -> DataFrame:
    """Departures per origin and destination per quarter hour: the demand a replay carries."""
    return logstats.od_demand_profile(trip_table(spark, tables_dir), interval)
