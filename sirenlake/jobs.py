"""Registry of jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from sirenlake.models import areas, fire_risk, forecast
from sirenlake.plans import (
    addresses,
    archive,
    batch,
    deliveries,
    documents,
    exports,
    geocoding,
    history,
    loading,
    maps,
    mirror,
    open_data,
    parsing,
    places,
    quality,
    repairs,
    salvage,
    sketches,
    spellings,
    type_counts,
    volume,
)
from sirenlake.streaming import alerts, upserts, windows


class Job(NamedTuple):
    """A job function taking ``(spark, data_dir)`` and its equivalent DuckDB SQL query, if one exists."""

    run: Callable[..., DataFrame]
    sql: str | None = None

    @property
    def purpose(self) -> str:
        """The summary line of the job function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes(self) -> bool:
        """Whether the job writes tables or files, and therefore takes an ``output`` directory."""
        return "output" in inspect.signature(self.run).parameters


_CATALOGUE = (
    Job(batch.run_call_batch, batch.BATCH_REPORT_SQL),
    Job(batch.run_call_update, batch.UPDATE_REPORTS_SQL),
    Job(loading.load_calls, loading.LOADED_CALLS_SQL),
    Job(loading.upsert_call_files, loading.MERGED_FILES_SQL),
    Job(loading.resume_call_load, loading.LOADED_VERSIONS_SQL),
    Job(parsing.parse_call_lines, parsing.PARSED_LINES_SQL),
    Job(parsing.quarantine_call_lines, parsing.QUARANTINED_LINES_SQL),
    Job(parsing.ingest_audit, parsing.INGEST_AUDIT_SQL),
    Job(parsing.file_time_order_check, parsing.FILE_TIME_ORDER_SQL),
    Job(salvage.salvage_rejected_lines),
    Job(type_counts.call_type_frequency, type_counts.TYPE_FREQUENCY_SQL),
    Job(type_counts.upsert_type_counts, type_counts.UPSERTED_COUNTS_SQL),
    Job(type_counts.adjust_type_counts, type_counts.ADJUSTED_COUNTS_SQL),
    Job(documents.fire_filter_counts, documents.FIRE_FILTER_COUNTS_SQL),
    Job(documents.fire_call_records, documents.FIRE_RECORDS_SQL),
    Job(documents.fire_date_key_check, documents.INVALID_DATE_KEYS_SQL),
    Job(documents.export_fire_documents, documents.FIRE_DOCUMENTS_SQL),
    Job(documents.refresh_fire_documents, documents.REFRESHED_DOCUMENTS_SQL),
    Job(documents.export_topic_documents, documents.TOPIC_DOCUMENTS_SQL),
    Job(exports.export_fire_json_lines, exports.FIRE_LINES_SQL),
    Job(exports.export_call_files, exports.UNESCAPED_CALLS_SQL),
    Job(exports.build_typed_calls, exports.TYPED_CALLS_SQL),
    Job(open_data.publish_open_call_counts, open_data.OPEN_COUNTS_SQL),
    Job(archive.list_archive_documents, archive.ARCHIVE_LISTING_SQL),
    Job(archive.read_archive_records, archive.ARCHIVE_RECORDS_SQL),
    Job(archive.audit_archive_documents, archive.ARCHIVE_AUDIT_SQL),
    Job(archive.restore_calls_from_archive, archive.RESTORED_CALLS_SQL),
    Job(archive.reconcile_archive_with_calls, archive.ARCHIVE_RECONCILIATION_SQL),
    Job(archive.consolidate_archive, archive.CONSOLIDATED_DOCUMENTS_SQL),
    Job(mirror.mirror_archive_buckets, mirror.MIRRORED_OBJECTS_SQL),
    Job(history.call_version_history, history.VERSION_HISTORY_SQL),
    Job(history.call_type_reclassifications, history.RECLASSIFICATIONS_SQL),
    Job(history.reconcile_feed_with_files, history.FEED_RECONCILIATION_SQL),
    Job(deliveries.resent_call_files, deliveries.DUPLICATE_DELIVERIES_SQL),
    Job(deliveries.feed_silences, deliveries.FEED_GAPS_SQL),
    Job(quality.call_field_profile, quality.FIELD_PROFILE_SQL),
    Job(quality.incident_number_gaps, quality.SEQUENCE_GAPS_SQL),
    Job(quality.incident_id_variants, quality.ID_VARIANTS_SQL),
    Job(repairs.repair_call_points, repairs.REPAIRED_POINTS_SQL),
    Job(geocoding.reverse_geocode_calls, geocoding.NEAREST_PLACES_SQL),
    Job(repairs.repair_call_times),
    Job(addresses.standardize_addresses),
    Job(spellings.call_type_spellings, spellings.TYPE_SPELLINGS_SQL),
    Job(spellings.watch_word_counts, spellings.WORD_COUNTS_SQL),
    Job(spellings.match_misspelled_types, spellings.TYPE_SUGGESTIONS_SQL),
    Job(volume.daily_call_volume, volume.DAILY_VOLUME_SQL),
    Job(volume.weekday_hour_profile, volume.WEEKLY_PROFILE_SQL),
    Job(volume.call_type_rollup, volume.TYPE_ROLLUP_SQL),
    Job(volume.monthly_top_types, volume.MONTHLY_TOP_TYPES_SQL),
    Job(volume.call_surge_days, volume.SURGE_DAYS_SQL),
    Job(volume.daily_peak_load, volume.PEAK_LOAD_SQL),
    Job(places.frequent_addresses, places.BUSIEST_PLACES_SQL),
    Job(places.repeat_fire_calls, places.REPEAT_FIRES_SQL),
    Job(places.address_episodes, places.EPISODES_SQL),
    Job(places.follow_up_call_types, places.FOLLOW_UPS_SQL),
    Job(maps.call_heat_map, maps.HEAT_MAP_SQL),
    Job(maps.calls_near_fires, maps.NEAR_FIRES_SQL),
    Job(maps.link_duplicate_reports, maps.LINKED_REPORTS_SQL),
    Job(maps.fire_density_zones, maps.DENSE_ZONES_SQL),
    Job(upserts.stream_load_call_files, upserts.LOADED_FILES_SQL),
    Job(upserts.stream_upsert_calls, upserts.UPSERTED_CALLS_SQL),
    Job(upserts.stream_type_frequency, upserts.LIVE_TYPE_COUNTS_SQL),
    Job(upserts.stream_fire_documents, upserts.LIVE_DOCUMENTS_SQL),
    Job(windows.stream_call_windows, windows.CALL_WINDOWS_SQL),
    Job(windows.stream_address_bursts, windows.ADDRESS_BURSTS_SQL),
    Job(alerts.stream_watch_word_alerts, alerts.WORD_ALERTS_SQL),
    Job(alerts.stream_fire_upgrades, alerts.FIRE_UPGRADES_SQL),
    Job(sketches.approx_distinct_addresses),
    Job(sketches.approx_heavy_addresses),
    Job(sketches.approx_feed_delay_quantiles),
    Job(areas.place_standby_posts),
    Job(areas.cluster_area_profiles),
    Job(forecast.forecast_hourly_calls),
    Job(fire_risk.predict_fire_calls),
    Job(fire_risk.address_fire_risk),
)

JOBS = {job.run.__name__: job for job in _CATALOGUE}
