"""Properties of the model-based detectors on small built tables."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.plans import detectors as dt


def _features(spark, x, split):
    rows = [(i, split[i], 0, [float(v) for v in x[i]]) for i in range(len(x))]
    return spark.createDataFrame(rows, "id long, split string, target int, features array<double>")


def test_average_path_matches_the_harmonic_formula():
    n = 256
    harmonic = sum(1.0 / i for i in range(1, n))
    assert math.isclose(dt.average_path(n), 2 * harmonic - 2 * (n - 1) / n, rel_tol=2e-3)
    assert dt.average_path(2) == 1.0 and dt.average_path(1) == 0.0


def test_isolation_forest_ranks_planted_outliers_high_and_repeats(spark):
    rng = np.random.default_rng(1)
    normal = rng.normal(size=(600, 5))
    planted = rng.normal(8, 0.5, size=(10, 5))  # ten far-away rows planted among the valid loans
    x = np.vstack([normal, planted])
    split = ["train"] * 500 + ["valid"] * 110
    table = _features(spark, x, split)
    train = table.where("split = 'train'")
    forest, psi = dt.fit_isolation_forest(train, "features", trees=50, sample=128)
    assert psi == 128 and len(forest) == 50
    scores = dt.isolation_scores(table, "features", forest, psi).toPandas().set_index("id")["score"]
    valid = scores.loc[500:]
    assert valid.loc[600:].min() > valid.loc[:599].quantile(0.95)
    again, _ = dt.fit_isolation_forest(train, "features", trees=50, sample=128)
    assert again == forest


def test_gaussian_matrices_are_seeded_with_variance_one_over_m():
    a = dt.gaussian_matrices(200, 50, 2, seed=3)
    assert np.array_equal(a, dt.gaussian_matrices(200, 50, 2, seed=3))
    assert abs(a.var() - 1 / 50) < 0.002


def test_one_class_svm_flags_planted_outliers(spark):
    rng = np.random.default_rng(12)
    x = np.vstack([rng.normal(size=(500, 4)), rng.normal(6, 0.5, size=(8, 4))])  # eight planted outliers
    split = ["train"] * 400 + ["valid"] * 108
    rows = [(i, split[i], [float(v) for v in x[i]]) for i in range(len(x))]
    table = spark.createDataFrame(rows, "id long, split string, v array<double>")
    decision, rho = dt.fit_one_class_svm(table.where("split = 'train'"), "v", nu=0.05, landmarks=64, steps=30)
    score = rho - decision(x)
    assert np.mean(score[:400] > 0) <= 0.08
    assert score[500:].min() > np.quantile(score[400:500], 0.9)


def test_projections_in_rounds_leave_only_scores(spark, monkeypatch):
    from pathlib import Path

    from ledgerlens.plans import detectors
    from ledgerlens.session import checkpoint_root

    root = Path(checkpoint_root(spark).removeprefix("file:"))
    x = np.random.default_rng(8).normal(size=(400, 12))
    rows = [(i, ("train", "valid")[i % 2], 0, r.tolist()) for i, r in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, split string, target int, v array<double>")
    mats = detectors.gaussian_matrices(12, 10, 3)

    def scores():
        found = detectors.projected_lof(table, "v", mats, 5, ["valid"]).collect()
        return {(r.bag, r.id): r.score for r in found}

    together = scores()
    monkeypatch.setattr(detectors, "ROUND_BYTES", 1)
    before = {f for f in root.rglob("*") if f.is_file()}
    apart = scores()
    left = sum(f.stat().st_size for f in root.rglob("*") if f.is_file() and f not in before)
    assert apart.keys() == together.keys() == {(b, i) for b in range(3) for i in range(1, 400, 2)}
    assert all(np.isclose(apart[k], together[k], rtol=1e-9) for k in apart)
    assert left < 8 * mats.shape[2] * len(x) * len(mats)  # less than the projected vectors
