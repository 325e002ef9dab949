"""The conditional random field: exact marginals, and accuracy on held-out documents."""

import random
from itertools import product

import numpy as np

from ledgerlens.llm.toxicity import ToxicityField, document_toxicity, fit_toxicity, score_toxicity


def test_marginals_match_enumeration():
    chance, field = np.random.default_rng(2), ToxicityField()
    field.steps = chance.normal(size=(2, 2))
    sizes = [4, 0, 1, 6]
    ranges = np.concatenate(([0], np.cumsum(sizes)))
    odds, truth, steps = chance.normal(size=sum(sizes)), [], np.zeros((2, 2))
    for a, b in zip(ranges[:-1], ranges[1:], strict=True):
        weights = {y: np.exp(sum(odds[a + k] * v for k, v in enumerate(y)) + sum(field.steps[u, v] for u, v in zip(y, y[1:], strict=False))) for y in product((0, 1), repeat=int(b - a))}
        total = sum(weights.values())
        truth += [sum(w for y, w in weights.items() if y[k]) / total for k in range(b - a)]
        for y, w in weights.items():
            for u, v in zip(y, y[1:], strict=False):
                steps[u, v] += w / total
    p, expected = field.marginals(odds, ranges)
    assert np.allclose(p, truth)
    assert np.allclose(expected, steps)


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.9
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.015


def test_spans_and_odd_rows(spark):
    # The words and labels are made up for this test.
    chance = random.Random(4)
    plain = [" ".join("".join(chance.choices("abcdefghij", k=4)) for _ in range(12)) for _ in range(200)]
    texts = [text + " you gronkhead, truly" * (i % 4 == 0) for i, text in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    field = fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "Ein é GRONKHEAD."), (3, "plain words " * 50_000)], "doc_id long, text string")
    got = {(r.doc_id, r.predicted): [(s["first"], s["last"]) for s in r.spans] for r in score_toxicity(odd, field).collect()}
    assert got == {(None, 0): [], (1, 0): [], (2, 1): [(6, 15)], (3, 0): []}
    assert score_toxicity(odd.limit(0), field).count() == 0
    assert {r.predicted for r in score_toxicity(odd, fit_toxicity(docs, labels.limit(0))).collect()} == {0}
