"""Spark jobs against their DuckDB statements on the small and the odd test tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.helpers import assert_same_rows
from trendfold.plans import classifier_jobs, panel_jobs

CASES = [
    (panel_jobs.load_returns, panel_jobs.PANEL_SQL),
    (panel_jobs.quarantine_returns, panel_jobs.QUARANTINE_SQL),
    (panel_jobs.load_instruments, panel_jobs.LOAD_INSTRUMENTS_SQL),
    (panel_jobs.load_signal_sets, panel_jobs.LOAD_SIGNAL_SETS_SQL),
    (panel_jobs.panel_profile, panel_jobs.PANEL_PROFILE_SQL),
    (panel_jobs.series_start, panel_jobs.SERIES_START_SQL),
    (panel_jobs.trading_calendar, panel_jobs.TRADING_CALENDAR_SQL),
    (panel_jobs.select_assets, panel_jobs.SELECT_ASSETS_SQL),
    (panel_jobs.drop_missing, panel_jobs.DROP_MISSING_SQL),
    (panel_jobs.join_asset_metadata, panel_jobs.JOIN_ASSET_METADATA_SQL),
    (panel_jobs.align_signals, panel_jobs.ALIGN_SIGNALS_SQL),
    (panel_jobs.annual_moments, panel_jobs.ANNUAL_MOMENTS_SQL),
    (classifier_jobs.signal_scores, classifier_jobs.SIGNAL_SCORES_SQL),
    (classifier_jobs.confusion_matrix, classifier_jobs.CONFUSION_MATRIX_SQL),
    (classifier_jobs.classification_scores, classifier_jobs.CLASSIFICATION_SCORES_SQL),
    (classifier_jobs.roc_auc, classifier_jobs.ROC_AUC_SQL),
    (classifier_jobs.roc_curve, classifier_jobs.ROC_CURVE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_statement(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert_same_rows(got, want[cols], cols, rel=1e-8)
