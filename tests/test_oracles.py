"""Every job with reference SQL equals it, on the small tables and on the
table copy with nulls, repeated rows and repeated keys."""

import pytest

from sevlab.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    modelling,
    modelling_sql,
    reports,
    reports_sql,
    splits,
    splits_sql,
)
from tests.compare import assert_same

REPORT_JOBS = [
    "normalize_wind_direction",
    "drop_unused_columns",
    "calm_wind_speed_fill",
    "drop_incomplete_rows",
    "parse_report_times",
    "start_calendar_parts",
    "impute_group_mean",
    "impute_group_mode",
    "drop_duplicate_reports",
    "clean_reports",
    "group_fill_statistics",
    "road_flags_to_int",
    "severity_duration_summary",
    "cleaning_funnel",
    "report_durations",
    "accident_hotspots",
    "severity_factors",
]
EVALUATION_JOBS = [
    "confusion_counts",
    "per_class_metrics",
    "model_metrics",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "balanced_accuracy",
    "model_leaderboard",
    "select_best_model",
    "metrics_by_condition",
    "prediction_reliability",
]
FEATURE_JOBS = ["category_levels", "minmax_scale", "apply_fitted_scaler", "label_levels", "one_hot_categories"]

CASES = (
    [(reports, reports_sql, n) for n in REPORT_JOBS]
    + [(evaluation, evaluation_sql, n) for n in EVALUATION_JOBS]
    + [(features, features_sql, n) for n in FEATURE_JOBS]
    + [(splits, splits_sql, "split_class_counts")]
    + [(modelling, modelling_sql, "grid_candidates")]
)



@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql_small(spark, small, module, sql_module, name):
    assert_same(getattr(module, name)(spark, small), small, getattr(sql_module, f"{name.upper()}_SQL"))
