"""Every library query with reference SQL returns the same rows as DuckDB does.

Run on the sf0.01 tables and on the small dirty copy (nulls, NaN, repeated
rows and keys).
"""

from __future__ import annotations

import pytest

from quarkflow.plans import diagnosis, events, ingest, records, scores, tuning
from tests.conftest import assert_same_rows, tables

CASES = [
    (scores, "select_predictions"), (scores, "positive_score"), (scores, "threshold_predict"),
    (scores, "stamp_run"), (scores, "confusion_counts"), (scores, "confusion_matrix"),
    (scores, "auc_roc"), (scores, "auc_pr"), (scores, "average_precision"),
    (scores, "f1_weighted"), (scores, "f1_binary"), (scores, "evaluate_predictions"),
    (scores, "evaluate_stored_scores"), (scores, "threshold_metrics"),
    (events, "cast_label"), (events, "select_features"), (events, "keyed_draw"),
    (events, "assemble_features"), (events, "scale_features"),
    (events, "feature_scale_stats"), (events, "feature_null_audit"),
    (events, "quarantine_invalid_rows"), (events, "label_distribution"),
    (events, "sample_fraction"), (events, "sample_exact_n"), (events, "random_split"),
    (events, "stratified_split"), (events, "kfold_assign"), (events, "split_counts"),
    (records, "records_to_table"), (records, "nested_to_json"), (records, "f1_from_counts"),
    (records, "json_records_write"),
    (ingest, "parquet_write_partitioned"), (ingest, "parquet_scan"),
    (tuning, "param_grid"), (scores, "calibration_bins"), (events, "feature_drift_by_run"),
    (scores, "lift_by_decile"), (scores, "signal_efficiency_at_background"),
    (events, "run_quality_report"), (scores, "tune_thresholds"),
    (diagnosis, "paired_model_test"), (diagnosis, "errors_by_feature_region"), (ingest, "audit_landed_files"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, scale):
    folder = tables(scale)
    query = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(query(spark, folder), folder, sql)
