"""Queries that have expected-result SQL: name -> (job, SQL)."""

from roadflow.operators import junctions, messages, periods, quality, rangeq, repair, replay, reports, stores, trips
from roadflow.plans import live, logs, streams, topic
from roadflow.plans import stores as store_jobs
from roadflow.streaming import consumer, lateness, travel

ORACLES = {
    "time_range": (store_jobs.time_range, rangeq.TIME_RANGE_SQL),
    "link_vehicle_totals": (store_jobs.link_vehicle_totals, rangeq.LINK_VEHICLE_TOTALS_SQL),
    "link_avg_speeds": (store_jobs.link_avg_speeds, rangeq.LINK_AVG_SPEEDS_SQL),
    "least_used_links": (store_jobs.least_used_links, rangeq.LEAST_USED_LINKS_SQL),
    "fastest_links": (store_jobs.fastest_links, rangeq.FASTEST_LINKS_SQL),
    "route_distances": (store_jobs.route_distances, rangeq.ROUTE_DISTANCES_SQL),
    "longest_routes": (store_jobs.longest_routes, rangeq.LONGEST_ROUTES_SQL),
    "answers_for_every_period": (store_jobs.answers_for_every_period, periods.ANSWERS_FOR_EVERY_PERIOD_SQL),
    "route_distances_by_length": (store_jobs.route_distances_by_length, rangeq.ROUTE_DISTANCES_BY_LENGTH_SQL),
    "link_stats": (store_jobs.link_stats, stores.LINK_STATS_SQL),
    "dedupe_stored_positions": (store_jobs.dedupe_stored_positions, stores.DEDUPE_STORED_POSITIONS_SQL),
    "upsert_link_stats": (store_jobs.upsert_link_stats, stores.UPSERT_LINK_STATS_SQL),
    "platoon_latest_state": (store_jobs.platoon_latest_state, stores.PLATOON_LATEST_STATE_SQL),
    "stream_batch_reconcile": (store_jobs.stream_batch_reconcile, stores.STREAM_BATCH_RECONCILE_SQL),
    "position_gaps": (store_jobs.position_gaps, stores.POSITION_GAPS_SQL),
    "speed_outliers": (store_jobs.speed_outliers, stores.SPEED_OUTLIERS_SQL),
    "speeding_observations": (store_jobs.speeding_observations, stores.SPEEDING_OBSERVATIONS_SQL),
    "hourly_link_report": (store_jobs.hourly_link_report, stores.HOURLY_LINK_REPORT_SQL),
    "busiest_links_per_hour": (store_jobs.busiest_links_per_hour, stores.BUSIEST_LINKS_PER_HOUR_SQL),
    "slowest_links_per_hour": (store_jobs.slowest_links_per_hour, stores.SLOWEST_LINKS_PER_HOUR_SQL),
    "link_congestion_index": (store_jobs.link_congestion_index, stores.LINK_CONGESTION_INDEX_SQL),
    "sort_trajectory_log": (logs.sort_trajectory_log, replay.LOG_ROWS_SQL),
    "log_csv_roundtrip": (logs.log_csv_roundtrip, replay.LOG_ROWS_SQL),
    "log_head": (logs.log_head, replay.LOG_HEAD_SQL),
    "tick_slice": (logs.tick_slice, replay.TICK_SLICE_SQL),
    "log_to_positions": (logs.log_to_positions, replay.LOG_TO_POSITIONS_SQL),
    "log_link_stats": (logs.log_link_stats, replay.LOG_LINK_STATS_SQL),
    "replay_idle_cutoff": (logs.replay_idle_cutoff, replay.REPLAY_IDLE_CUTOFF_SQL),
    "validate_trajectory_log": (logs.validate_trajectory_log, quality.VALIDATE_TRAJECTORY_LOG_SQL),
    "unknown_link_names": (logs.unknown_link_names, quality.UNKNOWN_LINK_NAMES_SQL),
    "repair_trajectory_log": (logs.repair_trajectory_log, repair.REPAIR_TRAJECTORY_LOG_SQL),
    "daily_log_load": (logs.daily_log_load, repair.DAILY_LOG_LOAD_SQL),
    "link_visits": (logs.link_visits, trips.LINK_VISITS_SQL),
    "trip_table": (logs.trip_table, trips.TRIP_TABLE_SQL),
    "network_summary": (logs.network_summary, reports.NETWORK_SUMMARY_SQL),
    "link_summary": (logs.link_summary, reports.LINK_SUMMARY_SQL),
    "link_demand": (logs.link_demand, reports.LINK_DEMAND_SQL),
    "link_traffic_state": (logs.link_traffic_state, reports.LINK_TRAFFIC_STATE_SQL),
    "od_summary": (logs.od_summary, reports.OD_SUMMARY_SQL),
    "vehicle_log": (logs.vehicle_log, reports.VEHICLE_LOG_SQL),
    "network_frames": (logs.network_frames, reports.NETWORK_FRAMES_SQL),
    "sampled_traces": (logs.sampled_traces, reports.SAMPLED_TRACES_SQL),
    "link_spillback_duration": (logs.link_spillback_duration, junctions.LINK_SPILLBACK_DURATION_SQL),
    "signal_green_split": (logs.signal_green_split, junctions.SIGNAL_GREEN_SPLIT_SQL),
    "decode_positions": (topic.decode_positions, messages.DECODE_POSITIONS_SQL),
    "topic_backfill": (topic.topic_backfill, messages.TOPIC_BACKFILL_SQL),
    "message_arrival_lag": (topic.message_arrival_lag, messages.MESSAGE_ARRIVAL_LAG_SQL),
    "duplicate_message_report": (topic.duplicate_message_report, quality.DUPLICATE_MESSAGE_REPORT_SQL),
    "quarantine_bad_messages": (topic.quarantine_bad_messages, quality.QUARANTINE_BAD_MESSAGES_SQL),
    "stream_link_stats": (streams.stream_link_stats, consumer.STREAM_LINK_STATS_SQL),
    "traffic_stream_consumer": (streams.traffic_stream_consumer, consumer.STREAM_LINK_STATS_SQL),
    "stream_stats_upsert": (streams.stream_stats_upsert, consumer.STREAM_LINK_STATS_SQL),
    "stream_raw_sink": (streams.stream_raw_sink, consumer.STREAM_RAW_SINK_SQL),
    "stream_windowed_link_counts": (streams.stream_windowed_link_counts, consumer.STREAM_WINDOWED_LINK_COUNTS_SQL),
    "stream_sliding_link_speed": (streams.stream_sliding_link_speed, consumer.STREAM_SLIDING_LINK_SPEED_SQL),
    "stream_platoon_sessions": (streams.stream_platoon_sessions, consumer.STREAM_PLATOON_SESSIONS_SQL),
    "stream_link_alerts": (streams.stream_link_alerts, consumer.STREAM_LINK_ALERTS_SQL),
    "stream_link_enrichment": (streams.stream_link_enrichment, consumer.STREAM_LINK_ENRICHMENT_SQL),
    "stream_arrival_monitor": (streams.stream_arrival_monitor, consumer.STREAM_ARRIVAL_MONITOR_SQL),
    "stream_platoon_state": (streams.stream_platoon_state, consumer.STREAM_PLATOON_STATE_SQL),
    "stream_late_data": (streams.stream_late_data, lateness.STREAM_LATE_DATA_SQL),
    "stream_restart": (streams.stream_restart, streams.STREAM_RESTART_SQL),
    "stream_link_travel_times": (streams.stream_link_travel_times, travel.STREAM_LINK_TRAVEL_TIMES_SQL),
    "live_traffic_answers": (live.live_traffic_answers, live.LIVE_TRAFFIC_ANSWERS_SQL),
    "replay_into_live_consumer": (live.replay_into_live_consumer, live.REPLAY_INTO_LIVE_CONSUMER_SQL),
    "hourly_consumer_runs": (live.hourly_consumer_runs, live.HOURLY_CONSUMER_RUNS_SQL),
    "stream_stats_excluding_late": (streams.stream_stats_excluding_late, lateness.STREAM_STATS_EXCLUDING_LATE_SQL),
}
