"""Folds and curve reports: reference SQL, brute force and the worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from peakcast import jobs


def _scored(spark, labels, scores):
    return spark.createDataFrame([(0, float(s), lab) for lab, s in zip(labels, scores)],
                                 "fold int, s double, label int")


def brute_grid(fpr, tpr, n=100):
    out = []
    for i in range(n):
        x = i / (n - 1)
        if i == 0:
            out.append(0.0)
            continue
        before = [k for k in range(len(fpr)) if fpr[k] <= x]
        after = [k for k in range(len(fpr)) if fpr[k] > x]
        b = before[-1]
        if fpr[b] == x or not after:
            out.append(tpr[b])
            continue
        a = after[0]
        out.append(tpr[b] + (tpr[a] - tpr[b]) * (x - fpr[b]) / (fpr[a] - fpr[b]))
    return out


def test_grid_mean_and_summary_match_brute_force(spark, sf_small):
    pts = jobs.roc_by_fold(spark, sf_small).toPandas()
    grid = jobs.roc_on_grid(spark, sf_small).toPandas()
    curves = {}
    for fold, g in pts.groupby("fold"):
        g = g.sort_values("point")
        want = brute_grid(g.fpr.tolist(), g.tpr.tolist())
        have = grid[grid.fold == fold].sort_values("i").tpr.to_numpy()
        assert np.allclose(have, want)
        curves[fold] = want
    mean = jobs.mean_roc(spark, sf_small).toPandas().sort_values("i")
    arr = np.array(list(curves.values()))
    m = arr.mean(axis=0)
    m[-1] = 1.0
    assert np.allclose(mean.mean_tpr, m) and np.allclose(mean.std_tpr, arr.std(axis=0))
    assert np.allclose(mean.upper, np.minimum(m + arr.std(axis=0), 1))
    summ = jobs.auc_summary(spark, sf_small).first()
    x = np.linspace(0, 1, 100)
    assert summ["mean_auc"] == pytest.approx(float(np.sum(np.diff(x) * (m[1:] + m[:-1]) / 2)))
    aucs = [r["auc"] for r in jobs.fold_auc(spark, sf_small).collect() if r["auc"] is not None]
    assert summ["folds"] == len(aucs)
    assert summ["std_auc"] == pytest.approx(float(np.std(aucs)))
