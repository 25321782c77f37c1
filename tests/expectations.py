"""Maps each query with an exact result to its reference SQL or brute-force implementation."""

from aforo.plans import (
    discovery,
    feed,
    files,
    history,
    patterns,
    publishing,
    readings,
    recent,
    streams,
)
from tests.brute_force import discovery as slow_discovery
from tests.brute_force import files as slow_files
from tests.brute_force import publishing as slow_publishing
from tests.brute_force import traffic as slow_traffic

SQL = {
    feed.feed_repeated_documents: feed.REPEATED_DOCUMENTS_SQL,
    readings.traffic_enriched_view: readings.ENRICHED_SQL,
    readings.traffic_summary_view: readings.MINUTE_SUMMARY_SQL,
    readings.traffic_validate: readings.CHECK_REPORT_SQL,
    readings.readings_quarantine: readings.QUARANTINE_SQL,
    readings.readings_deduplicate: readings.DEDUPLICATED_SQL,
    readings.feed_delay_report: readings.DELAY_REPORT_SQL,
    readings.stuck_sensor_runs: readings.STUCK_RUNS_SQL,
    readings.point_key_audit: readings.KEY_AUDIT_SQL,
    readings.open_formats_export: readings.CONTROL_TOTALS_SQL,
    recent.latest_readings: recent.LATEST_READINGS_SQL,
    recent.latest_enriched_readings: recent.LATEST_ENRICHED_READINGS_SQL,
    recent.recent_subarea_summary: recent.SUBAREA_SUMMARY_SQL,
    recent.minute_intensity_series: recent.INTENSITY_SERIES_SQL,
    recent.top_point_instants: recent.BUSIEST_INSTANTS_SQL,
    recent.top_points_last_hour: recent.BUSIEST_POINTS_SQL,
    recent.map_markers: recent.MARKERS_SQL,
    recent.source_fallback_series: recent.FALLBACK_SERIES_SQL,
    history.history_parse_times: history.PARSED_HISTORY_SQL,
    history.history_table_profile: history.TABLE_PROFILE_SQL,
    history.history_time_clustered: history.DAILY_PROFILE_SQL,
    history.history_summary_export: history.EXPORTED_SUMMARY_SQL,
    history.history_daily_summary: history.DAILY_SUMMARY_SQL,
    history.history_completeness: history.COMPLETENESS_SQL,
    history.history_gap_fill: history.RESAMPLED_SERIES_SQL,
    history.traffic_unified_view: history.UNIFIED_SQL,
    patterns.weekly_traffic_profile: patterns.WEEKLY_PROFILE_SQL,
    patterns.traffic_anomalies: patterns.ANOMALIES_SQL,
    discovery.catalog_urls: discovery.CATALOG_URLS_SQL,
    files.duplicate_resources: files.DUPLICATES_SQL,
    streams.stream_deduplicate: streams.UNIQUE_READINGS_SQL,
    streams.stream_minute_summary: streams.ON_TIME_MINUTE_SUMMARY_SQL,
    streams.stream_district_traffic: streams.DISTRICT_TRAFFIC_SQL,
    streams.stream_top_points: streams.SLIDING_TOP_POINTS_SQL,
    streams.stream_latest_state: streams.LATEST_STATE_SQL,
    streams.stream_validate: streams.QUALITY_LOG_SQL,
    streams.stream_point_outages: streams.OUTAGES_SQL,
}
BRUTE_FORCE = {
    feed.feed_ingest: slow_traffic.feed_ingest,
    feed.feed_ingest_report: slow_traffic.feed_ingest_report,
    feed.feed_field_audit: slow_traffic.feed_field_audit,
    feed.feed_validate_snapshots: slow_traffic.feed_validate_snapshots,
    feed.feed_replace_current: slow_traffic.feed_replace_current,
    feed.feed_upsert: slow_traffic.feed_upsert,
    feed.realtime_end_to_end: slow_traffic.realtime_end_to_end,
    feed.points_ingest: slow_traffic.points_ingest,
    feed.points_ingest_report: slow_traffic.points_ingest_report,
    feed.points_monthly_changes: slow_traffic.points_monthly_changes,
    history.history_month_load: slow_traffic.history_month_load,
    history.history_load_report: slow_traffic.history_load_report,
    history.history_backfill_resume: slow_traffic.history_backfill_resume,
    discovery.page_anchors: slow_discovery.page_anchors,
    discovery.crawl_follow_links: slow_discovery.crawl_follow_links,
    discovery.crawl_visit_order: slow_discovery.crawl_visit_order,
    discovery.crawl_page_depths: slow_discovery.crawl_page_depths,
    discovery.crawl_resources: slow_discovery.crawl_resources,
    discovery.catalog_page_resources: slow_discovery.catalog_page_resources,
    discovery.resource_discovery: slow_discovery.resource_discovery,
    discovery.portals_without_resources: slow_discovery.portals_without_resources,
    discovery.catalog_crawl_coverage: slow_discovery.catalog_crawl_coverage,
    discovery.broken_resource_links: slow_discovery.broken_resource_links,
    discovery.portal_convert_inventory: slow_discovery.portal_convert_inventory,
    discovery.inventory_outcome_counts: slow_discovery.inventory_outcome_counts,
    discovery.portal_quality_scorecard: slow_discovery.portal_quality_scorecard,
    files.resource_output_names: slow_files.resource_output_names,
    files.archive_entries: slow_files.archive_entries,
    files.csv_dialect_profile: slow_files.csv_dialect_profile,
    files.csv_records: slow_files.csv_records,
    files.csv_rejected_records: slow_files.csv_rejected_records,
    files.csv_column_types: slow_files.csv_column_types,
    files.csv_schema_drift: slow_files.csv_schema_drift,
    files.format_guide_audit: slow_files.format_guide_audit,
    files.csv_union_by_header: slow_files.csv_union_by_header,
    files.landed_files_convert: slow_files.landed_files_convert,
    files.convert_resume: slow_files.convert_resume,
    files.downloads_land: slow_files.downloads_land,
    files.csv_guide_republish: slow_files.csv_guide_republish,
    files.csv_record_changes: slow_files.csv_record_changes,
    publishing.dashboard_refresh: slow_publishing.dashboard_refresh,
    publishing.shared_views_reload: slow_publishing.shared_views_reload,
    streams.stream_feed_ingest: slow_traffic.stream_feed_ingest,
    streams.stream_file_conversion: slow_files.stream_file_conversion,
}
EXACT_QUERIES = [*SQL, *BRUTE_FORCE]

# Columns with implementation-defined text or paths; other tests check their properties.
_UNCHECKED_COLUMNS = ("unique_name", "local_path", "parquet_path", "note")
