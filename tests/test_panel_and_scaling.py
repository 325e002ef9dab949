"""Filled series, their window statistics and train-only scaling against plain pandas and numpy."""

import random

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import panel
from ledgerlens.operators.scaling import ScalingState

MONTHS = range(14)


@pytest.fixture(scope="module")
def series():
    chance = random.Random(3)
    rows = [[chance.choice((None, 0.0, chance.uniform(-50, 50), chance.uniform(1, 1e5))) for _ in MONTHS] for _ in range(30)]
    return [*rows, [None] * 14, [None] * 13 + [7.0], [5.0] + [None] * 13, [float("nan"), 1.0] + [None] * 12]


@pytest.fixture(scope="module")
def loans(spark, series):
    # Months in the wrong order: month 10 follows month 9, wherever its column is.
    order = sorted(MONTHS, key=str)
    schema = "id long, split string, " + ", ".join(f"m{m}_balance double" for m in order)
    return spark.createDataFrame([(i, "train", *(row[m] for m in order)) for i, row in enumerate(series)], schema)


@pytest.fixture(scope="module")
def filled(series):
    return pd.DataFrame(series, dtype=float).ffill(axis=1).bfill(axis=1).fillna(0.0).to_numpy()


def test_fill(loans, filled):
    got = {r.id: r.filled for r in panel.panel_fill(loans).collect()}
    np.testing.assert_array_equal([got[i] for i in range(len(filled))], filled)


def test_window_statistics(loans, filled):
    months = {"w_main": [0, 3, 6, 9, 12], "w_alt1": [0, 2, 4, 6, 8, 10, 12], "w_alt2": [0, 3, 6, 9]}
    levels = {(r.id, r.window): (r.trend, r.vol) for r in panel.window_trend_vol(loans).collect()}
    changes = {(r.id, r.window): (r.dmean, r.dstd) for r in panel.window_pct_change(loans).collect()}
    assert len(levels) == len(changes) == 3 * len(filled)
    for window, chosen in months.items():
        for i, x in enumerate(filled[:, chosen]):
            change = np.diff(x) / (np.abs(x[:-1]) + 1e-9)
            assert levels[i, window] == pytest.approx(((x[-1] - x[0]) / (abs(x[0]) + 1 + 1e-9), x.std() / (abs(x.mean()) + 1 + 1e-9)), rel=1e-9, abs=1e-12)
            assert changes[i, window] == pytest.approx((change.mean(), change.std()), rel=1e-9, abs=1e-12)


def test_global_trend(loans, filled):
    got = {r.id: r.global_trend for r in panel.global_trend(loans).collect()}
    for i, x in enumerate(filled):
        assert got[i] == pytest.approx((x[-1] - x[0]) / (abs(x[0]) + 1 + 1e-9))


def test_scaling_with_the_state_of_the_train_rows(spark):
    chance = random.Random(4)
    train = [(i, "train", chance.choice((None, 9999.0, chance.gauss(700, 40))), 3.0, None) for i in range(41)]
    new = [(100, "test", None, 4.0, 2.0), (101, "test", 812.5, None, None)]
    schema = "id long, split string, credit double, constant double, missing double"
    columns = ["credit", "constant", "missing"]
    state = ScalingState.fit(spark.createDataFrame(train, schema), columns, {"credit": 9999.0})
    known = pd.DataFrame([r[2:] for r in train], dtype=float).replace(9999.0, np.nan)
    fill = known.median().fillna(0.0)
    x, asked = known.fillna(fill).to_numpy(), pd.DataFrame([r[2:] for r in new], dtype=float).fillna(fill).to_numpy()
    nonzero = lambda v: np.where(v == 0, 1.0, v)
    expected = {
        "robust": (asked - np.median(x, 0)) / nonzero(np.subtract(*np.percentile(x, [75, 25], axis=0))),
        "standard": (asked - x.mean(0)) / nonzero(x.std(0)),
        "minmax": (asked - x.min(0)) / nonzero(np.ptp(x, axis=0)),
    }
    for method, values in expected.items():
        got = {(r.id, r.column): r.scaled for r in state.long_scaled(spark.createDataFrame(new, schema), method).collect()}
        np.testing.assert_allclose([[got[r[0], c] for c in columns] for r in new], values, rtol=1e-9, atol=1e-9)
