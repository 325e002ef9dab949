"""Fill, ranks, shares of train scores and tail probabilities against numpy, detector by detector."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import calibration
from ledgerlens.operators.metrics import precision_of_powers, ranking_metrics
from ledgerlens.operators.ordering import cumulative_counts
from ledgerlens.plans.scores import Calibration


@pytest.fixture(scope="module")
def scores():
    chance, rows = random.Random(6), []
    for detector in ("heavy", "tied", "few", "none"):
        for i in range(360):
            value = {"heavy": chance.paretovariate(1.5), "tied": float(chance.randrange(1, 9)), "few": float(i % 2), "none": None}[detector]
            rows.append((i, ("train", "valid", "test")[i % 3], i % 7 == 0, detector, None if chance.random() < 0.1 else value))
    return pd.DataFrame(rows, columns=["id", "split", "target", "detector", "score"])


def expected(scores, q_grid):
    """filled, rank01 and ecdf by (detector, id); u, exceedances and alpha by (detector, q); prob by all three."""
    loans, tails, probs = {}, {}, {}
    for detector, own in scores.groupby("detector"):
        train = own[own.split == "train"].score.astype(float)
        known = train.notna().any()
        train = np.sort(train.fillna(train.median() if known else 0.0).to_numpy())
        for q in q_grid:
            u = train[int(np.floor(q * (len(train) - 1)))] if known else 0.0
            above = train[train > u]
            alpha = 1 / (np.log(above / (u + 1e-12) + 1e-12).mean() + 1e-12) if known and len(above) >= 10 else None
            tails[detector, q] = (u, len(above), alpha)
        for _, part in own.groupby("split"):
            x = part.score.astype(float)
            some = x.notna().any()
            x = x.fillna(x.median() if some else 0.0).to_numpy()
            rank = (pd.Series(x).rank().to_numpy() - 1) / (len(x) - 1) if some else np.zeros(len(x))
            for i, s, r in zip(part.id, x, rank, strict=True):
                loans[detector, i] = (s, r, (train <= s).sum() / (len(train) + 1e-12) if known else 0.5)
                for q in q_grid:
                    u, _, alpha = tails[detector, q]
                    if alpha is None:
                        probs[detector, i, q] = r
                    elif s <= u:
                        probs[detector, i, q] = q * (s - x.min()) / (u - x.min() + 1e-12)
                    else:
                        probs[detector, i, q] = min(max(1 - q * (s / (u + 1e-12)) ** -alpha, q + 1e-6), 1 - 1e-9)
    return loans, tails, probs


def test_calibration_steps(spark, scores):
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in scores.astype(object).itertuples(index=False)]
    long = spark.createDataFrame([(int(i), s, int(t), d, v) for i, s, t, d, v in rows], "id long, split string, target int, detector string, score double").repartition(5)
    q_grid = (0.85, 0.9, 0.95)
    loans, tails, probs = expected(scores, q_grid)

    ranked = calibration.rank01(long)
    shares = {(r.detector, r.id): r.ecdf for r in calibration.train_ecdf(long).collect()}
    got = {(r.detector, r.id): (r.score, r.rank01, shares[r.detector, r.id]) for r in ranked.collect()}
    assert got.keys() == loans.keys()
    for key, values in loans.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key

    fitted = calibration.tail_fit(long, q_grid)
    found = {(r.detector, r.q): (r.u, r.exceedances, r.alpha) for r in fitted.collect()}
    assert found.keys() == tails.keys()
    for key, (u, n, alpha) in tails.items():
        assert found[key][:2] == pytest.approx((u, n)) and found[key][2] == (alpha if alpha is None else pytest.approx(alpha)), key

    for r in calibration.tail_probability(ranked, fitted).collect():
        assert r.prob == pytest.approx(probs.pop((r.detector, r.id, r.q)), abs=1e-9)
    assert not probs


def test_precision_of_powers_merges_scores_that_rounding_makes_equal(spark):
    chance, edge = random.Random(4), [0.0, 1.0, np.nextafter(1.0, 0), np.nextafter(0.7, 0), 0.7, np.nextafter(0.7, 1), np.nextafter(0.7, 1) + 2**-53]
    rows = [(chance.randrange(2), float(chance.choice([*edge, round(chance.random(), 2)]))) for _ in range(600)]
    df = spark.createDataFrame(rows, "target int, p double")
    powers = [1.0, 1.1, 1.6]
    found = {r.gamma: r.auprc for r in precision_of_powers(df.withColumn("k", F.lit("a")), ["k"], "p", "target", powers).collect()}
    grid = df.withColumn("gamma", F.explode(F.array(*map(F.lit, powers)))).withColumn("p", F.pow("p", "gamma"))
    assert found == pytest.approx({r.gamma: r.auprc for r in ranking_metrics(grid, ["gamma"], "p", "target").collect()}, abs=1e-12)


def test_calibration_counts_the_scores_once(spark, scores, monkeypatch):
    calls = []
    monkeypatch.setattr(calibration, "cumulative_counts", lambda *a, **k: calls.append(a) or cumulative_counts(*a, **k))
    rows = [(int(r.id), r.split, int(r.target), r.detector, None if pd.isna(r.score) else float(r.score)) for r in scores.itertuples()]
    fitted = Calibration(spark.createDataFrame(rows, "id long, split string, target int, detector string, score double"), ["heavy", "tied", "few", "none"])
    assert fitted.ranked.count() == len(rows) and len(calls) == 1


def test_cumulative_counts_find_buckets_with_compiled_comparisons(spark):
    x = np.random.default_rng(3).integers(0, 400, 900).astype(float)
    x[:3] = np.inf, -np.inf, 0.0
    df = spark.createDataFrame([("a", float(v)) for v in x], "k string, x double")
    for buckets in (2, 5, 64):
        out = cumulative_counts(df, ["k"], "x", {"n": F.lit(1)}, buckets)
        assert "lambdafunction" not in out._jdf.queryExecution().optimizedPlan().toString()
        assert {r["x"]: r["below_n"] for r in out.collect()} == {v: int((x < v).sum()) for v in x}
