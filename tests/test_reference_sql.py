"""Every deterministic job equals its reference SQL, on regular and odd data."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same, duck

from eventcast.plans import hindsight as H
from eventcast.plans import modelling as M
from eventcast.plans import panels as PN
from eventcast.plans import preparation as PR
from eventcast.plans import profiles as PF
from eventcast.plans import search as S

CASES = [
    (H.report_history, H.REPORT_HISTORY_SQL),
    (PR.require_not_null, PR.REQUIRE_NOT_NULL_SQL),
    (PR.exclude_values, PR.EXCLUDE_VALUES_SQL),
    (PR.exclude_pattern, PR.EXCLUDE_PATTERN_SQL),
    (PR.select_units, PR.SELECT_UNITS_SQL),
    (PR.exclude_soft_deleted, PR.EXCLUDE_SOFT_DELETED_SQL),
    (PR.fill_defaults, PR.FILL_DEFAULTS_SQL),
    (PR.null_when, PR.NULL_WHEN_SQL),
    (PR.merge_columns, PR.MERGE_COLUMNS_SQL),
    (PR.collapse_category, PR.COLLAPSE_CATEGORY_SQL),
    (PR.one_hot, PR.ONE_HOT_SQL),
    (PR.clean_events, PR.CLEAN_EVENTS_SQL),
    (PR.parse_day_report, PR.PARSE_DAY_REPORT_SQL),
    (PR.current_event_reports, PR.CURRENT_EVENT_REPORTS_SQL),
    (PN.daily_counts, PN.DAILY_COUNTS_QUERY_SQL),
    (PN.daily_counts_multi, PN.DAILY_COUNTS_MULTI_SQL),
    (PN.accident_pyramid, PN.ACCIDENT_PYRAMID_SQL),
    (S.best_sweep_trials, S.BEST_SWEEP_TRIALS_SQL),
    (PN.active_days_filter, PN.ACTIVE_DAYS_FILTER_SQL),
    (PN.date_bounds, PN.DATE_BOUNDS_SQL),
    (PN.date_spine, PN.DATE_SPINE_SQL),
    (PN.cross_join_grid, PN.CROSS_JOIN_GRID_SQL),
    (PN.densify_panel, PN.DENSIFY_PANEL_SQL),
    (PN.warmup_trim, PN.WARMUP_TRIM_SQL),
    (PN.dense_category_panel, PN.DENSE_CATEGORY_PANEL_SQL),
    (PN.cleaned_event_volume, PN.CLEANED_EVENT_VOLUME_SQL),
    (PN.asset_type_panel, PN.ASSET_TYPE_PANEL_SQL),
    (PN.enrich_dimension, PN.ENRICH_DIMENSION_SQL),
    (PN.head_tail, PN.HEAD_TAIL_SQL),
    (PN.trailing_sum_job, PN.TRAILING_SUM_SQL),
    (PN.forward_label, PN.FORWARD_LABEL_SQL),
    (PN.lagged_trailing_sum, PN.LAGGED_TRAILING_SUM_SQL),
    (PN.rolling_features_job, PN.ROLLING_FEATURES_SQL),
    (PN.dense_rolling_features, PN.DENSE_ROLLING_FEATURES_SQL),
    (PN.area_rolling_features, PN.AREA_ROLLING_FEATURES_SQL),
    (PN.date_range_filter, PN.DATE_RANGE_FILTER_SQL),
    (PN.design_matrix_job, PN.DESIGN_MATRIX_SQL),
    (M.train_test_split, M.TRAIN_TEST_SPLIT_SQL),
    (M.kfold_shuffled, M.KFOLD_SHUFFLED_SQL),
    (M.kfold_contiguous, M.KFOLD_CONTIGUOUS_SQL),
    (M.persistence_metrics, M.PERSISTENCE_METRICS_SQL),
    (M.persistence_baseline, M.PERSISTENCE_BASELINE_SQL),
    (S.trial_log_scan, S.TRIAL_LOG_SCAN_SQL),
    (S.sweep_score_ranges, S.SWEEP_SCORE_RANGES_SQL),
    (S.select_trials, S.SELECT_TRIALS_SQL),
    (S.trial_log_sink, S.TRIAL_LOG_SINK_SQL),
    (S.predictor_subsets, S.PREDICTOR_SUBSETS_SQL),
    (PN.order_by_date, PN.ORDER_BY_DATE_SQL),
    (PF.distinct_values, PF.DISTINCT_VALUES_SQL),
    (PF.describe_numeric, PF.DESCRIBE_NUMERIC_SQL),
    (PF.pairwise_correlation, PF.PAIRWISE_CORRELATION_SQL),
    (PF.column_density, PF.COLUMN_DENSITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base), sql)
