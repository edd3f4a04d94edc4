"""Classifier jobs: the laws their learned outputs must obey."""

from __future__ import annotations

import glob

import pytest

from peakcast import jobs
from peakcast.plans import features as fe
from peakcast.session import output_path
from peakcast.sources.sinks import newest_version


@pytest.fixture(scope="module")
def preds(spark, sf_small):
    return jobs.daily_peak_risk(spark, sf_small).toPandas()


def test_export_text_format(spark, sf_small):
    lines = jobs.export_predictions_text(spark, sf_small).toPandas()
    assert lines.class_line.isin(["0.000000000000000000e+00", "1.000000000000000000e+00"]).all()
    root = newest_version(spark, output_path(spark, "prediction_text")).replace("file:", "")
    written = [ln for f in sorted(glob.glob(f"{root}/probabilities/part-*")) for ln in open(f).read().splitlines()]
    assert len(written) == len(lines)
    for ln in written:
        a, b = ln.split(",")
        assert abs(float(a) + float(b) - 1) < 1e-6 and "e" in a


def test_feature_importance(spark, sf_small):
    imp = jobs.feature_importance(spark, sf_small).toPandas()
    assert set(imp.feature) <= set(fe.DAILY_FEATURES)
    assert (imp.splits > 0).all()
    assert list(imp["rank"]) == list(range(1, len(imp) + 1))
    assert list(imp.splits) == sorted(imp.splits, reverse=True)


def test_daily_validation_and_calibration(spark, sf_small):
    rep = jobs.daily_model_validation(spark, sf_small).toPandas().sort_values("fold")
    assert list(rep.fold) == list(range(10))
    training = jobs.daily_training_table(spark, sf_small)
    assert rep.test_rows.sum() == training.count()
    assert rep.test_positives.sum() == training.where("label = 1").count()
    aucs = rep.auc.dropna()
    assert len(aucs) > 0 and aucs.mean() > 0.5
    cal = jobs.oof_calibration(spark, sf_small).toPandas()
    assert cal.rows.sum() == training.count()
    assert cal["bin"].between(0, 9).all()


def test_hourly_validation_laws(spark, sf_small):
    rep = jobs.hourly_model_validation(spark, sf_small).toPandas().sort_values("fold")
    training = jobs.hourly_training_table(spark, sf_small)
    assert list(rep.fold) == list(range(10))
    assert rep.test_rows.sum() == training.count()
    assert rep.test_positives.sum() == training.where("label = 1").count()
    sizes = rep.test_rows.tolist()
    assert max(sizes) - min(sizes) <= 2
    assert rep.auc.dropna().mean() > 0.5


@pytest.mark.parametrize("job", [jobs.daily_validation_roc, jobs.hourly_validation_roc])
def test_learned_mean_roc(spark, sf_small, job):
    curve = job(spark, sf_small).toPandas().sort_values("i")
    assert list(curve.i) == list(range(100))
    assert curve.mean_tpr.iloc[0] == 0 and curve.mean_tpr.iloc[-1] == 1
    assert (curve.mean_tpr.diff().dropna() >= -1e-12).all()
    assert ((curve.lower <= curve.mean_tpr + 1e-12) & (curve.mean_tpr <= curve.upper + 1e-12)).all()
    assert curve.mean_tpr.mean() > 0.5


def test_hourly_importance(spark, sf_small):
    imp = jobs.hourly_feature_importance(spark, sf_small).toPandas()
    assert set(imp.feature) <= set(fe.HOURLY_FEATURES) and len(imp) > 0
