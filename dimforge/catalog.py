"""Every query of the library by name, each a function of (spark, tables_folder).

Used by the command line (``python -m dimforge``) and the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import (approximate, census, control, documents, feed_reports, history_fold,
                            history_rewrites, intake, load_audits, marts, quality, quarantine, recall, retention)
from dimforge.streaming import feed_stream

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "clean_strings": intake.clean_strings,
    "validate_email": intake.validate_email,
    "validate_date": intake.validate_date,
    "lenient_date": intake.lenient_date,
    "reject_reasons": intake.reject_reasons,
    "split_valid_rejected": intake.split_valid_rejected,
    "reject_report": intake.reject_report,
    "latest_per_key": marts.latest_per_key,
    "current_projection": marts.current_projection,
    "scd2_intervals": marts.scd2_intervals,
    "history_projection": marts.history_projection,
    "change_detection": marts.change_detection,
    "upsert": marts.upsert,
    "insert_ignore": marts.insert_ignore,
    "merge_current": marts.merge_current,
    "merge_history": marts.merge_history,
    "merge_action_summary": marts.merge_action_summary,
    "dq_not_null": quality.dq_not_null,
    "dq_unique": quality.dq_unique,
    "dq_accepted_values": quality.dq_accepted_values,
    "dq_valid_email": quality.dq_valid_email,
    "dq_suite": quality.dq_suite,
    "dq_summary": quality.dq_summary,
    "primary_key_check": quality.primary_key_check,
    "foreign_key_check": quality.foreign_key_check,
    "not_null_constraint": quality.not_null_constraint,
    "check_constraint": quality.check_constraint,
    "duplicate_keys": feed_reports.duplicate_keys,
    "row_counts": feed_reports.row_counts,
    "column_profile": feed_reports.column_profile,
    "repeated_feed_rows": feed_reports.repeated_feed_rows,
    "feed_file_manifest": feed_reports.feed_file_manifest,
    "reject_rate_by_month": feed_reports.reject_rate_by_month,
    "late_arrivals": feed_reports.late_arrivals,
    "nationality_truncations": feed_reports.nationality_truncations,
    "visits_per_patient": feed_reports.visits_per_patient,
    "monthly_active_patients": feed_reports.monthly_active_patients,
    "same_day_conflicts": feed_reports.same_day_conflicts,
    "undated_visits": feed_reports.undated_visits,
    "key_variants": feed_reports.key_variants,
    "control_seed": control.control_seed,
    "control_update": control.control_update,
    "strategy_dispatch": control.strategy_dispatch,
    "approx_distinct_patients": approximate.approx_distinct_patients,
    "approx_column_profile": approximate.approx_column_profile,
    "approx_frequent_keys": approximate.approx_frequent_keys,
    "approx_visit_quantiles": approximate.approx_visit_quantiles,
    "patient_identity_clusters": approximate.patient_identity_clusters,
    "stream_raw_ingest": feed_stream.stream_raw_ingest,
    "stream_current_state": feed_stream.stream_current_state,
    "stream_reject_counts": feed_stream.stream_reject_counts,
    "stream_visit_counts": feed_stream.stream_visit_counts,
    "stream_history_upsert": feed_stream.stream_history_upsert,
    "incremental_history_load": history_fold.incremental_history_load,
    "dq_failures": quality.dq_failures,
    "entity_keys": marts.entity_keys,
    "late_arrival_rewrites": history_rewrites.late_arrival_rewrites,
    "monthly_patient_census": census.monthly_patient_census,
    "patient_retention_purge": retention.patient_retention_purge,
    "quarantine_recoveries": quarantine.quarantine_recoveries,
    "snapshot_version_diff": load_audits.snapshot_version_diff,
    "ignored_corrections": load_audits.ignored_corrections,
    "repeated_warehouse_runs": load_audits.repeated_warehouse_runs,
    "patient_document_export": documents.patient_document_export,
    "delivery_recall_job": recall.delivery_recall_job,
}
