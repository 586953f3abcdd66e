"""Map each built-in query that can be expressed in SQL to its reference SQL."""

from tablewatch.queries import (
    growth,
    growth_sql,
    history,
    history_sql,
    identity,
    identity_sql,
    ingest,
    ingest_sql,
    keyed,
    keyed_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    replay,
    replay_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    timelines,
    timelines_sql,
)

REFERENCE_SQL = {
    ingest.load_manifest: ingest_sql.MANIFEST_ENTRIES,
    ingest.load_observation_log: ingest_sql.ACCEPTED_LINES,
    ingest.recreate_log_table: ingest_sql.DAILY_LOG_TOTALS,
    refresh.stage_replay_batch: refresh_sql.STAGED_LARGEST_BATCH,
    refresh.stage_live_stats: refresh_sql.STAGED_LIVE_VIEW,
    refresh.refresh_current_from_batch: refresh_sql.CURRENT_AFTER_LARGEST_BATCH,
    refresh.refresh_current_live: refresh_sql.CURRENT_AFTER_LIVE_VIEW,
    refresh.snapshot_history: refresh_sql.HISTORY_AFTER_SNAPSHOT,
    refresh.refresh_history_live: refresh_sql.HISTORY_AFTER_LIVE_RUN,
    refresh.refresh_history_from_batch: refresh_sql.HISTORY_AFTER_BATCH_RUN,
    refresh.classify_changes: refresh_sql.CHANGE_TYPES,
    replay.discover_all_batches: replay_sql.ALL_BATCHES,
    replay.discover_pending_batches: replay_sql.PENDING_BATCHES,
    replay.pending_observations: replay_sql.PENDING_OBSERVATIONS,
    replay.backfill_current: replay_sql.BACKFILLED_CURRENT,
    replay.backfill_history: replay_sql.BACKFILLED_HISTORY,
    replay.catch_up_current: replay_sql.CAUGHT_UP_CURRENT,
    replay.catch_up_history: replay_sql.CAUGHT_UP_HISTORY,
    replay.history_including_late_rows: replay_sql.HISTORY_BY_EVENT_TIME,
    replay.resume_replay_after_stop: replay_sql.BACKFILL_SUMMARY,
    keyed.keyed_history_of_events: keyed_sql.EVENT_TYPE_HISTORY,
    keyed.keyed_upsert_of_orders: keyed_sql.LATEST_ORDERS,
    quality.late_observations: quality_sql.DROPPED_ROWS,
    quality.duplicate_observations: quality_sql.DUPLICATE_OBSERVATIONS,
    quality.cast_violations: quality_sql.OUT_OF_RANGE_VALUES,
    quality.rejected_inbox_lines: quality_sql.REJECTED_LINES,
    quality.batch_quality_report: quality_sql.BATCH_QUALITY,
    quality.manifest_coverage: quality_sql.MANIFEST_COVERAGE,
    quality.allow_list_coverage: quality_sql.ALLOW_LIST_COVERAGE,
    identity.joined_key_collisions: identity_sql.KEY_COLLISIONS,
    identity.reissue_version_ids: identity_sql.RECOMPUTED_SCD_IDS,
    identity.table_recreations: identity_sql.RECREATIONS,
    identity.vanished_tables: identity_sql.MISSING_TABLES,
    identity.rename_lineage: identity_sql.LINEAGES,
    history.history_as_of: history_sql.STATE_AS_OF,
    history.history_diff_between_times: history_sql.STATE_DIFFERENCES,
    history.history_column_changes: history_sql.COLUMN_CHANGES,
    history.history_daily_storage: history_sql.DAILY_STORAGE,
    history.history_change_rates: history_sql.CHANGE_RATES,
    history.risk_events_with_version: history_sql.RISK_EVENTS,
    history.history_integrity_audit: history_sql.INTEGRITY_VIOLATIONS,
    history.reconcile_current_with_history: history_sql.CURRENT_HISTORY_MISMATCHES,
    history.repair_history: history_sql.REPAIRED_HISTORY,
    history.archive_old_versions: history_sql.ARCHIVED_AND_ACTIVE,
    history.roll_back_runs: replay_sql.ROLLED_BACK_TABLES,
    history.apply_allow_list_change: replay_sql.HISTORY_UNDER_NEW_ALLOW_LIST,
    timelines.history_with_drops: timelines_sql.SIZE_HISTORY_WITH_DROPS,
    timelines.design_history: timelines_sql.DESIGN_PERIODS,
    timelines.unsorted_episodes: timelines_sql.UNSORTED_EPISODES,
    timelines.history_with_deadband: timelines_sql.DEADBAND_HISTORY,
    timelines.vacuum_effects: timelines_sql.VACUUMS,
    growth.weekly_schema_growth: growth_sql.WEEKLY_GROWTH,
    growth.fastest_growing_tables: growth_sql.FASTEST_GROWING,
    growth.row_count_anomalies: growth_sql.ROW_COUNT_ANOMALIES,
    storage.storage_rollup: storage_sql.STORAGE_ROLLUP,
    storage.largest_tables_per_database: storage_sql.LARGEST_TABLES,
    storage.maintenance_candidates: storage_sql.MAINTENANCE_QUEUE,
    storage.physical_design_mix: storage_sql.DESIGN_BREAKDOWN,
    profiles.profile_row_counts: profiles_sql.ROW_COUNTS,
    profiles.profile_string_width: profiles_sql.STRING_WIDTHS,
    profiles.profile_row_skew: profiles_sql.ROW_SKEWS,
    profiles.profile_fleet_batch: profiles_sql.REGISTERED_TABLE_PROFILES,
    profiles.profile_and_track_growth: profiles_sql.GROWTH_HISTORY,
    profiles.profile_storage_size: profiles_sql.STORAGE_SIZES,
    profiles.profile_layout: profiles_sql.LAYOUTS,
    profiles.profile_staleness: profiles_sql.STALENESS,
    profiles.profile_encoding: profiles_sql.ENCODINGS,
    profiles.file_overlap_depth: profiles_sql.FILE_OVERLAP,
    streams.stream_history: replay_sql.BACKFILLED_HISTORY,
    streams.stream_current: streams_sql.LATEST_STATES,
    streams.stream_load_inbox: ingest_sql.ACCEPTED_DISTINCT_PAYLOADS,
    streams.stream_daily_schema_health: streams_sql.SCHEMA_HEALTH,
    streams.stream_size_alerts: streams_sql.SIZE_ALERTS,
    streams.stream_observation_sessions: streams_sql.OBSERVATION_SESSIONS,
    models.forecast_table_size: models_sql.SIZE_FORECASTS,
    models.forecast_database_full: models_sql.CAPACITY_FORECASTS,
}
