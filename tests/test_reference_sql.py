"""Each job against reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from callsift.plans import encoding_jobs, history_jobs, ingest_jobs, model_jobs, outcome_jobs, run_jobs
from callsift.plans import reference_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (ingest_jobs.ingest_contact_history, sql.CLEAN_CONTACTS_SQL),
    (ingest_jobs.incremental_ingest_contacts, sql.CLEAN_CONTACTS_SQL),
    (ingest_jobs.contact_quarantine, sql.CONTACT_QUARANTINE_SQL),
    (ingest_jobs.normalize_categories, sql.NORMALIZED_CATEGORY_COUNTS_SQL),
    (ingest_jobs.contact_version_report, sql.CONTACT_VERSIONS_SQL),
    (ingest_jobs.feature_null_report, sql.CURRENT_VERSION_NULLS_SQL),
    (ingest_jobs.dedupe_scoring_requests, sql.DISTINCT_REQUESTS_SQL),
    (ingest_jobs.csv_scan, sql.CSV_ROWS_SQL),
    (ingest_jobs.csv_quarantine, sql.CSV_REJECTED_SQL),
    (ingest_jobs.table_from_rows, sql.REFERENCE_ROWS_SQL),
    (ingest_jobs.table_from_columns, sql.REQUEST_FEATURES_SQL),
    (ingest_jobs.drop_target, sql.CONTACTS_WITHOUT_LABEL_SQL),
    (ingest_jobs.select_target, sql.CONTACT_LABELS_SQL),
    (ingest_jobs.numeric_passthrough, sql.NUMERIC_AS_DOUBLE_SQL),
    (outcome_jobs.merge_outcome_updates, sql.MERGED_OUTCOMES_SQL),
    (outcome_jobs.outcome_update_conflicts, sql.CONFLICTING_REPORTS_SQL),
    (outcome_jobs.orphan_outcome_updates, sql.ORPHAN_UPDATES_SQL),
    (outcome_jobs.accuracy_after_outcome_merge, sql.MERGED_RUN_ACCURACY_SQL),
    (run_jobs.latest_model_outputs, sql.LATEST_OUTPUTS_SQL),
    (run_jobs.evaluation_pairs, sql.EVALUATION_PAIRS_SQL),
    (run_jobs.accuracy, sql.RUN_ACCURACY_SQL),
    (run_jobs.class_report, sql.RUN_CLASS_REPORT_SQL),
    (run_jobs.report_averages, sql.RUN_REPORT_AVERAGES_SQL),
    (run_jobs.confusion_matrix, sql.RUN_CONFUSION_MATRIX_SQL),
    (run_jobs.confusion_matrix_wide, sql.RUN_CONFUSION_WIDE_SQL),
    (run_jobs.accuracy_by_campaign, sql.RUN_CAMPAIGN_ACCURACY_SQL),
    (run_jobs.label_distribution_by_campaign, sql.CAMPAIGN_LABEL_SHARES_SQL),
    (encoding_jobs.category_vocabulary, sql.CATEGORY_VOCABULARY_SQL),
    (encoding_jobs.category_counts, sql.CATEGORY_SHARES_SQL),
    (encoding_jobs.slot_layout, sql.SLOT_LAYOUT_SQL),
    (encoding_jobs.one_hot_encode, sql.HOT_SLOTS_SQL),
    (encoding_jobs.one_hot_encode_ignore_unknown, sql.REQUEST_HOT_SLOTS_SQL),
    (encoding_jobs.unseen_category_values, sql.UNSEEN_VALUES_SQL),
    (encoding_jobs.assemble_features, sql.NONZERO_FEATURES_SQL),
    (encoding_jobs.label_index, sql.LABEL_IDS_SQL),
    (model_jobs.train_test_split, sql.HOLDOUT_FLAGS_SQL),
    (encoding_jobs.category_vocabulary_train_only, sql.TRAIN_VOCABULARY_SQL),
    (encoding_jobs.constant_features, sql.CONSTANT_FEATURES_SQL),
    (ingest_jobs.column_roles, sql.FEATURE_GROUPS_SQL),
    (ingest_jobs.schema_report, sql.COLUMN_TYPES_SQL),
    (run_jobs.client_outcome_summary, sql.CLIENT_OUTCOMES_SQL),
    (run_jobs.compare_model_runs, sql.RUN_COMPARISON_SQL),
    (run_jobs.find_weak_segments, sql.WEAK_SEGMENTS_SQL),
    (history_jobs.derive_contact_features, sql.CONTACT_FEATURES_SQL),
    (history_jobs.feature_drift_report, sql.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, query, sf):
    from tests.conftest import data_dir
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base), query)
