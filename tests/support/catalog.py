"""Map each built-in query that is expressible in SQL to its reference SQL."""

from tickloom.plans import (
    mailbox,
    mailbox_sql,
    mesh,
    mesh_sql,
    records,
    records_sql,
    sensors,
    sensors_sql,
    series,
    series_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    traffic.access_counts: traffic_sql.ACCESS_COUNTS,
    traffic.top_pages: traffic_sql.TOP_PAGES,
    traffic.user_top_page_counts: traffic_sql.USER_TOP_PAGE_COUNTS,
    traffic.daily_top_pages: traffic_sql.DAILY_TOP_PAGES,
    traffic.access_csv_ingest: traffic_sql.PARSED_ACCESS_LINES,
    traffic.access_counts_merge: traffic_sql.MERGED_ACCESS_COUNTS,
    traffic.all_page_sliding_counts: traffic_sql.ALL_PAGE_WINDOWS,
    traffic.window_top_pages: traffic_sql.WINDOW_TOP_PAGES,
    traffic.page_share_shift: traffic_sql.PAGE_SHARE_SHIFT,
    traffic.visit_lateness: traffic_sql.VISIT_LATENESS,
    traffic.history_difference_backfill: traffic_sql.HISTORY_COMPARISON,
    traffic.window_update_log: traffic_sql.WINDOW_UPDATES,
    traffic.web_traffic_reports: traffic_sql.TRAFFIC_REPORTS,
    traffic.stream_top_page_windows: traffic_sql.TOP_PAGE_WINDOWS,
    traffic.stream_history_difference: traffic_sql.WINDOW_DIFFERENCES,
    traffic.stream_running_top_pages: traffic_sql.RUNNING_TOP_PAGES,
    records.global_count_sums: records_sql.GLOBAL_SUMS,
    records.keyed_count_sums: records_sql.KEYED_SUMS,
    records.resume_offsets: records_sql.RESUME_OFFSETS,
    records.sum_reconciliation: records_sql.SUM_RECONCILIATION,
    records.encode_sum_records: records_sql.ENCODED_SUMS,
    records.global_sum_forwarder: records_sql.FORWARDED_GLOBAL_SUMS,
    records.keyed_sum_forwarder: records_sql.FORWARDED_KEYED_SUMS,
    records.topic_archive_exactly_once: records_sql.ARCHIVED_RECORDS,
    records.broker_sum_forwarder: records_sql.RECEIVED_SUMS,
    mailbox.throttle_plain: mailbox_sql.PLAIN_OUTCOMES,
    mailbox.throttle_waits: mailbox_sql.WAITS,
    mailbox.throttle_backlog: mailbox_sql.BACKLOG,
    mailbox.throttle_exempt: mailbox_sql.EXEMPT_OUTCOMES,
    mailbox.mailbox_throttle: mailbox_sql.DELIVERED_MESSAGES,
    sensors.extract_readings: sensors_sql.READINGS,
    sensors.threshold_updates: sensors_sql.THRESHOLD_HISTORY,
    sensors.payload_audit: sensors_sql.PAYLOAD_KINDS,
    sensors.field_spreads: sensors_sql.FIELD_SPREADS,
    sensors.moving_average: sensors_sql.MOVING_AVERAGES,
    sensors.single_feed_moving_average: sensors_sql.SINGLE_FEED_AVERAGES,
    sensors.smoothed_site_readings: sensors_sql.SMOOTHED_LEVELS,
    sensors.sample_latest_observation: sensors_sql.SAMPLED_OBSERVATIONS,
    sensors.threshold_asof: sensors_sql.THRESHOLDS_AT_POLLS,
    sensors.coherence_backfill: sensors_sql.CHECKS,
    sensors.single_feed_coherence: sensors_sql.SINGLE_FEED_CHECKS,
    sensors.alarm_episodes: sensors_sql.ALARM_EPISODES,
    sensors.threshold_backtest: sensors_sql.BACKTEST,
    sensors.stale_averages: sensors_sql.STALE_POLLS,
    sensors.sensor_deviation: sensors_sql.SENSOR_ERRORS,
    sensors.site_calibration: sensors_sql.CALIBRATION_LINES,
    sensors.learned_thresholds: sensors_sql.LEARNED_THRESHOLDS,
    sensors.route_messages_by_topic: sensors_sql.ROUTE_SUMMARY,
    sensors.stream_moving_average: sensors_sql.TIMELY_MOVING_AVERAGES,
    sensors.stream_site_state: sensors_sql.SITE_STATE,
    sensors.coherence_alarm_monitor: sensors_sql.ALARMS,
    sensors.stream_shared_threshold_alarms: sensors_sql.SHARED_THRESHOLD_ALARMS,
    mesh.latest_parent: mesh_sql.LATEST_PARENTS,
    mesh.parent_changes: mesh_sql.LABELLED_BEATS,
    mesh.node_liveness: mesh_sql.LIVENESS,
    mesh.missing_nodes: mesh_sql.MISSING_NODES,
    mesh.live_topology: mesh_sql.LIVE_EDGES,
    mesh.outage_episodes: mesh_sql.OUTAGES,
    mesh.node_availability: mesh_sql.AVAILABILITY,
    mesh.orphaned_nodes: mesh_sql.ORPHANS,
    mesh.route_depths: mesh_sql.ROUTES,
    mesh.relay_load: mesh_sql.RELAY_LOAD,
    mesh.routing_loops: mesh_sql.LOOPS,
    mesh.reachability_by_tick: mesh_sql.REACHABILITY,
    mesh.heartbeat_ingest: mesh_sql.HOURLY_SUMMARY,
    mesh.registry_upsert: mesh_sql.MERGED_REGISTRY,
    mesh.parent_history: mesh_sql.PARENT_SPELLS,
    mesh.stream_parent_changes: mesh_sql.CHANGE_FEED,
    mesh.stream_missing_nodes: mesh_sql.MISSING_WITHOUT_LATE_BEATS,
    mesh.stream_live_topology: mesh_sql.LIVE_EDGES,
    series.series_spread: series_sql.SPREADS,
    series.smooth_once: series_sql.SMOOTHED_ONCE,
    series.smoothing_outliers: series_sql.OUTLIERS,
}
