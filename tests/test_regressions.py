"""Regressions in the neighbour blocks, the embedding, ingest and the streaming jobs."""

import datetime

import numpy as np
import pytest
from ledgerlens.plans.feature_matrix import principal_axes
from ledgerlens.sources.ingest import check_schema
from ledgerlens.streaming.jobs import _sink_ids, utc_day


def test_principal_axes_match_svd_across_scales(spark):
    x = np.random.default_rng(2).normal(size=(400, 4)) * [1, 1e12, 30, 1e5]
    df = spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>").repartition(20)
    mean, variances, axes = principal_axes(df, "v", 4)
    _, scale, expected = np.linalg.svd(x - x.mean(0), full_matrices=False)
    assert np.allclose(mean, x.mean(0))
    assert np.allclose(variances, scale**2 / 399, rtol=1e-6)
    assert (np.diff(variances) < 0).all()
    assert np.allclose(np.abs(np.diag(expected @ axes)), 1, atol=1e-6)


def test_schema_check_sees_the_stored_columns(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.001/loans_valid.parquet")
    check_schema(stored, stored.schema, "valid")
    with pytest.raises(ValueError, match="credit_score"):
        check_schema(stored.drop("credit_score"), stored.schema, "valid")


def test_ingest_rejects_a_split_without_a_column(spark, data_root, tmp_path):
    from ledgerlens.sources.ingest import ingest_loans

    for split in ("train", "valid", "test"):
        df = spark.read.parquet(f"{data_root}/sf0.001/loans_{split}.parquet").limit(5)
        (df.drop("credit_score") if split == "valid" else df).write.parquet(f"{tmp_path}/loans_{split}.parquet")
    with pytest.raises(ValueError, match="valid: missing column credit_score"):
        ingest_loans(spark, str(tmp_path), f"{tmp_path}/out")


def test_sink_of_a_cut_off_first_write_reads_as_empty(spark, tmp_path):
    (tmp_path / "scores" / "_temporary" / "0").mkdir(parents=True)
    assert _sink_ids(spark, str(tmp_path / "scores")).count() == 0
    assert _sink_ids(spark, str(tmp_path / "none")) is None


def test_day_is_utc_in_any_time_zone(spark):
    df = spark.sql("select timestamp '2026-11-03 23:30:00 UTC' as t")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_day("t")).first()[0] == datetime.date(2026, 11, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_embedding_and_forty_projections(spark):
    from ledgerlens.plans.detectors import rp_lof_rank_scores
    from ledgerlens.plans.feature_matrix import FeatureSet, embed

    x = np.random.default_rng(4).normal(size=(300, 6)) * [1, 1e6, 3, 1, 50, 1e3]
    rows = [(i, ("train", "valid", "test")[i % 3], 0, r.tolist()) for i, r in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, split string, target int, features array<double>")
    made, fitted = embed(FeatureSet(table, list("abcdef"), {}), 4)
    v = np.array([r.v for r in made.where("split = 'train'").orderBy("id").collect()])
    train = x[::3] - x[::3].mean(0)
    _, scale, _ = np.linalg.svd(train, full_matrices=False)
    assert np.allclose((v**2).sum(0), scale[:4] ** 2, rtol=1e-6)
    assert (np.diff(fitted["explained"]) < 0).all()
    scores = rp_lof_rank_scores(made, bags=40, dims=4, k=5).collect()
    assert len(scores) == 300
    assert all(0 <= r.score <= 1 for r in scores)


def test_codes_of_a_large_vocabulary(spark):
    from ledgerlens.operators.cleaning import fit_vocabulary
    from ledgerlens.plans.feature_matrix import with_codes

    train = spark.range(120_000).selectExpr("lpad(id, 7, '0') as name", "if(id = 0, null, 'a') as kind")
    new = spark.createDataFrame([(1, "0000007", "a"), (2, "other", None), (3, None, "b")], "id int, name string, kind string")
    got = {r.id: (r.name_code, r.kind_code) for r in with_codes(new, fit_vocabulary(train, ["name", "kind"]), ["name", "kind"]).collect()}
    # In binary order, MISSING and UNKNOWN come after digits and before small letters.
    assert got == {1: (7.0, 2.0), 2: (120_000.0, 0.0), 3: (120_000.0, 1.0)}


def test_shortfall_follows_original_terms_without_monthly_ones(spark):
    from ledgerlens.operators.amortization import amort_shortfall

    df = spark.createDataFrame([(1, "train", 6.0, 360.0, 1000.0, 1000.0, "FRM"), (2, "train", 0.0, 11.0, 1000.0, 950.0, "FRM")],
                               "id long, split string, original_interest_rate double, original_loan_term double, "
                               "m0_interest_bearing_upb double, m1_interest_bearing_upb double, product_type string")
    got = {r.id: r.amort_short_mean for r in amort_shortfall(df).collect()}
    assert got == pytest.approx({1: 1.0, 2: 0.5}, abs=1e-6)


def test_a_changed_scaling_state_is_noticed(spark):
    from ledgerlens.operators.scaling import ScalingState
    from ledgerlens.plans.features import check_same_scaling

    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (None,)], "x double")
    state = ScalingState.fit(df, ["x"])
    check_same_scaling(df, state, ScalingState.from_frame(state.to_frame(spark)))
    changed = ScalingState({"x": state.rows["x"] | {"median": 1.0}}, state.sentinels)
    with pytest.raises(ValueError, match="differently"):
        check_same_scaling(df, state, changed)


def test_a_restarted_stream_reuses_its_scaling_state(spark, tmp_path):
    from ledgerlens.operators.scaling import ScalingState
    from ledgerlens.streaming.jobs import _saved_state

    state = ScalingState.fit(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"])
    state.save(spark, f"{tmp_path}/state")
    assert _saved_state(spark, f"{tmp_path}/no-train-table", f"{tmp_path}/state").rows == state.rows


def test_a_micro_batch_takes_many_small_files(spark, tmp_path):
    from ledgerlens.streaming.jobs import monitor_scores

    day = datetime.datetime(2026, 3, 1, 12)
    rows = [(i, "test", float(i), day) for i in range(12)]
    spark.createDataFrame(rows, "loan_id long, split string, amort double, scored_at timestamp").repartition(6).write.parquet(f"{tmp_path}/feed")
    assert [(r.rows, r.amort_mean) for r in monitor_scores(spark, f"{tmp_path}/feed", f"{tmp_path}/out").collect()] == [(12, 5.5)]
    assert len([f for f in (tmp_path / "out" / "checkpoint" / "commits").iterdir() if f.name.isdigit()]) == 1
