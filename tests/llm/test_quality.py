"""The byte network: exact gradient, and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa

from ledgerlens.llm.quality import ByteNetwork, document_quality, fit_quality, keep_quality, score_quality


def batch(texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw])))


def test_gradient_matches_differences():
    texts, labels = ["ab!" * 200, "", "some words here", "é" * 128], np.array([0, 1, 1, 0], np.float32)
    network = ByteNetwork()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    loss = lambda: -np.mean([np.log(p if y else 1 - p) for p, y in zip(network.forward(*batch(texts))["p"], labels, strict=True)])
    made = network.gradient(network.forward(*batch(texts)), labels)
    for name, at in (("filters", (1, ord("b"), 3)), ("filters", (2, 0xC3, 0)), ("usual", 2), ("hidden", (3, 4)), ("out", 5), ("out_bias", 0)):
        values = network.weights[name]
        before, step = values[at], 1e-5
        values[at] = before + step
        high = loss()
        values[at] = before - step
        low = loss()
        values[at] = before
        assert abs((high - low) / (2 * step) - made[name][at]) < 1e-4


def test_score_does_not_depend_on_neighbours():
    network, texts = ByteNetwork(), ["a", "x" * 128, "b" * 300, "", "longer text " * 90]
    together = network.scores(pa.array([*texts, None]))
    alone = [network.scores(pa.array([t]))[0] for t in [*texts, None]]
    assert np.allclose(together, alone, atol=1e-6)


def test_held_out_accuracy_and_stage(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = document_quality(spark, f"{data_root}/sf0.1")
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality]) > 0.99


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", None), (1, "", None), (2, "word " * 40_000, 2.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    network = fit_quality(docs, labels)
    assert score_quality(docs, network).where("score between 0 and 1").count() == 4
    assert keep_quality(docs, network).columns == docs.columns
    assert score_quality(docs.limit(0), network).count() == 0
