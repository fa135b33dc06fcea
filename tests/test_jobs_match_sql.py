"""Tests that each job matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from lakeward.plans import (
    backfill,
    backfill_sql,
    curation,
    curation_sql,
    drills,
    drills_sql,
    erasure,
    erasure_sql,
    governed,
    governed_sql,
    layers,
    layers_sql,
    lineage,
    lineage_sql,
    load,
    load_sql,
    messages,
    messages_sql,
    monitoring,
    monitoring_sql,
    privacy,
    privacy_audits,
    privacy_audits_sql,
    privacy_sql,
    quality,
    quality_sql,
    retention,
    retention_sql,
    upserts,
    upserts_sql,
)
from lakeward.streaming import (
    changes,
    changes_sql,
    downstream,
    downstream_sql,
    keyed,
    keyed_sql,
    totals,
    totals_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    load.lake_load_run: load_sql.STORED_COUNTS,
    load.protected_batch_load: load_sql.PROTECTED_RECORDS,
    load.stage_metrics: load_sql.STAGE_COUNTS,
    curation.all_sources_curated_load: curation_sql.CURATED_RECORDS,
    curation.lake_table_corrections: curation_sql.CORRECTED_RECORDS,
    drills.failed_run_recovery: drills_sql.ROWS_AFTER_EACH_ATTEMPT,
    drills.lake_save_modes: drills_sql.ROWS_AFTER_EACH_SAVE_MODE,
    drills.partitioned_write: drills_sql.PEOPLE_FROM_PARTITIONS,
    drills.open_lake_table: drills_sql.RECORDS_SEEN_AT_EACH_STAGE,
    backfill.bad_day_backfill: backfill_sql.REPAIRED_RECORDS,
    erasure.requested_erasure: erasure_sql.REMAINING_ROWS,
    messages.lake_partition_read: messages_sql.PROFILE_WEEK,
    messages.landed_stream_compaction: messages_sql.COMPACTED_COUNTS,
    messages.offset_gap_audit: messages_sql.OFFSET_GAPS,
    messages.payload_schema_drift: messages_sql.PAYLOAD_FIELDS,
    upserts.people_upsert: upserts_sql.MERGED_PEOPLE,
    upserts.protected_upsert: upserts_sql.MERGED_PROTECTED_PEOPLE,
    upserts.upsert_and_publish: upserts_sql.PATH_AND_CATALOG_TOTALS,
    upserts.upsert_batches_in_order: upserts_sql.TOTALS_AFTER_EACH_BATCH,
    upserts.upsert_conflict_check: upserts_sql.CONFLICTING_KEYS,
    upserts.upsert_change_audit: upserts_sql.CHANGED_FIELDS,
    upserts.people_history: upserts_sql.VERSIONS_WITH_VALIDITY_PERIODS,
    privacy.hash_columns: privacy_sql.DIGESTS,
    privacy.mask_columns: privacy_sql.MASKS,
    privacy.consistent_tokens: privacy_sql.TOKENS,
    privacy.email_pseudonyms: privacy_sql.EMAIL_PSEUDONYMS,
    privacy.role_projection: privacy_sql.PEOPLE_FOR_FINANCE_AND_SUPPORT,
    privacy.role_views_publish: privacy_sql.VISIBLE_COLUMNS_BY_ROLE,
    privacy.protected_people_release: privacy_sql.ANALYST_RELEASE,
    privacy.tokenized_activity: privacy_sql.ACTIVITY_BY_TOKEN,
    privacy.masked_test_extract: privacy_sql.SAMPLED_RECORDS,
    privacy_audits.clear_text_leak_audit: privacy_audits_sql.PII_LEAKS,
    privacy_audits.sensitive_column_scan: privacy_audits_sql.COLUMNS_WITH_PII,
    privacy_audits.pseudonym_collision_audit: privacy_audits_sql.PSEUDONYM_COLLISIONS,
    privacy_audits.reidentification_risk: privacy_audits_sql.GROUP_SIZES_BY_LEVEL,
    privacy_audits.linked_identity_groups: privacy_audits_sql.LINKED_GROUPS,
    retention.retention_erasure: retention_sql.ERASED_COUNTS,
    quality.quality_suite: quality_sql.RULE_OUTCOMES,
    quality.quality_score: quality_sql.SUITE_SCORES,
    quality.table_level_checks: quality_sql.LINEITEM_CHECKS,
    quality.cross_table_checks: quality_sql.ORPHAN_COUNTS,
    quality.quality_gate_load: quality_sql.VALIDATED_RECORDS,
    quality.daily_quality_alerts: quality_sql.DAILY_SCORES,
    quality.value_drift_alerts: quality_sql.VALUE_DRIFT,
    quality.column_profile: quality_sql.PEOPLE_PROFILE,
    quality.suggested_quality_rules: quality_sql.SUGGESTED_RULES_ON_UPDATES,
    monitoring.threshold_alerts: monitoring_sql.THRESHOLD_BREACHES,
    monitoring.alert_episodes: monitoring_sql.BREACH_EPISODES,
    monitoring.run_health_report: monitoring_sql.WEEKLY_HEALTH,
    monitoring.learned_alert_bounds: monitoring_sql.LEARNED_THRESHOLDS,
    lineage.lineage_records: lineage_sql.TRACKED_OPERATIONS,
    lineage.lineage_row_loss: lineage_sql.ROW_COUNT_CHANGES,
    lineage.lineage_schema_drift: lineage_sql.COLUMN_CHANGES,
    lineage.dataset_freshness: lineage_sql.LAST_WRITES,
    lineage.lineage_downstream_impact: lineage_sql.DOWNSTREAM_DATASETS,
    lineage.sensitive_column_spread: lineage_sql.SENSITIVE_COLUMN_REACH,
    lineage.lineage_rebuild_order: lineage_sql.REBUILD_WAVES,
    layers.lambda_union_view: layers_sql.BOTH_LAYERS,
    layers.lambda_serving_view: layers_sql.SERVED_RECORDS,
    layers.layer_reconciliation: layers_sql.LAYER_DIFFERENCES,
    changes.stream_deduplicate: changes_sql.DISTINCT_RECORDS,
    keyed.kappa_replay: keyed_sql.ACCOUNT_STATES,
    keyed.keyed_change_feed: keyed_sql.SINGLE_BATCH_CHANGE_FEED,
    downstream.keyed_topic_mirror: downstream_sql.LIVE_KEYS,
    downstream.landed_daily_volumes: downstream_sql.DAILY_VOLUMES,
    governed.constrained_people_merge: governed_sql.VALID_AND_REJECTED_PEOPLE,
    governed.evolving_people_merge: governed_sql.PEOPLE_WITH_LATEST_UPDATE,
    changes.stream_upsert: changes_sql.LATEST_PEOPLE,
    totals.stream_hourly_totals: totals_sql.HOURLY_TOTALS,
    totals.stream_quality_monitor: totals_sql.BAD_MESSAGES_BY_PERIOD,
    totals.stream_threshold_alerts: totals_sql.DAILY_ALERTS,
    totals.stream_silence_alerts: totals_sql.MESSAGE_GAPS,
}

# Columns the reference SQL cannot reproduce, each mapped to a predicate that every row must satisfy.
NONDETERMINISTIC_COLUMNS = {
    load.stage_metrics: {"duration_seconds": "duration_seconds > 0"},
    drills.failed_run_recovery: {
        "error": "if(attempt = 1, contains(error, 'queue'), error IS NULL)"
    },
    messages.landed_stream_compaction: {"data_files": "data_files >= 1"},
    monitoring.threshold_alerts: {
        "message": "startswith(message, metric || ' ' || direction)"
    },
    lineage.lineage_records: {"logged_at": "logged_at IS NOT NULL"},
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    result_df = job(spark, data_dir)
    nondeterministic_columns = NONDETERMINISTIC_COLUMNS.get(job, {})
    assert_matches_sql(
        result_df, SQL_BY_JOB[job], data_dir, ignoring=nondeterministic_columns
    )
    for predicate in nondeterministic_columns.values():
        assert result_df.filter(f"({predicate}) IS NOT TRUE").isEmpty()
