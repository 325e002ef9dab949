"""Moments of column products against NumPy."""

import numpy as np

from ledgerlens.plans.detectors import pair_model
from ledgerlens.plans.feature_matrix import FeatureSet


def test_pair_moments_match_numpy(spark):
    x = np.random.default_rng(8).normal(size=(500, 5)) * [1, 10, 1e4, 2, 3] + 5
    table = spark.createDataFrame([(i, "train", r.tolist()) for i, r in enumerate(x)], "id long, split string, features array<double>")
    pairs, mu, sd = pair_model(FeatureSet(table.repartition(6), list("abcde"), {}))
    z = x[:, pairs[:, 0]] * x[:, pairs[:, 1]]
    assert len(pairs) == 10
    assert np.allclose(mu, z.mean(0)) and np.allclose(sd, z.std(0))
