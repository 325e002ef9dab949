"""The review jobs against plain Python over the smallest tables."""

from itertools import permutations

import numpy as np
import pytest

from ledgerlens.operators.cleaning import CATEGORICAL_CODES, CATEGORICAL_SENTINEL_COLUMNS
from ledgerlens.plans import review, scores
from ledgerlens.sources.loans import DETECTORS, loans


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def rows(spark, data):
    return [r.asDict() for r in loans(spark, data).collect()]


def missing(x):
    return x is None or x != x


def precision(target, score):
    """Average precision with steps at distinct scores; None without positives."""
    target, score = np.array(target), np.array(score)
    if not target.sum():
        return None
    return sum((target[score == s].sum() / target.sum()) * target[score >= s].mean() for s in set(score.tolist()))


def test_segments(spark, data, rows):
    valid = {r["id"]: r for r in rows if r["split"] == "valid"}
    matrix = {r.id: r for r in scores.score_matrix(spark, data).collect() if r.split == "valid"}
    found = review.segment_metrics(spark, data).collect()
    for attribute, detector in {(r.attribute, r.detector) for r in found}:
        assert sum(r.loans for r in found if (r.attribute, r.detector) == (attribute, detector)) == len(valid)
    assert len({r.attribute for r in found}) == 14
    known = [r.rp_lof for r in matrix.values() if not missing(r.rp_lof)]
    for attribute in ("channel", "seller_name", "property_state"):
        groups = {}
        for k, r in valid.items():
            text = (r[attribute] or "").strip()
            if attribute in CATEGORICAL_SENTINEL_COLUMNS and text in CATEGORICAL_CODES:
                text = ""
            score = matrix[k].rp_lof
            groups.setdefault("".join(c.upper() if c.isascii() else c for c in text) or "MISSING", []).append((r["target"], np.median(known) if missing(score) else score))
        got = {r.segment: r for r in found if (r.attribute, r.detector) == (attribute, "rp_lof")}
        assert got.keys() == groups.keys()
        for segment, pairs in groups.items():
            assert (got[segment].loans, got[segment].positives) == (len(pairs), sum(t for t, _ in pairs))
            assert got[segment].auprc == pytest.approx(precision(*zip(*pairs, strict=True)))


def test_drift(spark, data, rows):
    found = {r.column: r for r in review.input_drift(spark, data).collect()}
    train, test = ([r for r in rows if r["split"] == s] for s in ("train", "test"))
    assert len(found) == len(spark.read.parquet(f"{data}/loans_train.parquet").columns) - 2
    for column in ("credit_score", "m3_estimated_ltv", "pre_harp_flag", "seller_name", "original_loan_term"):
        values = [[None if missing(r[column]) else r[column] for r in part] for part in (train, test)]
        if column != "seller_name":
            known = sorted(x for x in values[0] if x is not None)
            cuts = {next(x for x in known if 10 * sum(y <= x for y in known) >= k * len(known)) for k in range(1, 10)} if known else set()
            values = [[None if x is None else sum(c < x for c in cuts) for x in part] for part in values]
        psi = 0
        for b in {*values[0], *values[1]}:
            p, q = (max(part.count(b) / len(part), 1e-4) for part in values)
            psi += (q - p) * np.log(q / p)
        assert found[column].psi == pytest.approx(psi, abs=1e-12)
        assert found[column].missing_test == pytest.approx(100 * values[1].count(None) / len(test))
    order = sorted(found.values(), key=lambda r: (-round(r.psi, 9), r.column))
    assert [r.rank for r in order] == list(range(1, len(order) + 1))


def test_audit(spark, data, rows):
    measures = ["current_actual_upb", "current_interest_rate", "current_non_interest_bearing_upb", "estimated_ltv", "interest_bearing_upb", "loan_age", "monthly_reporting_period", "remaining_months_to_legal_maturity"]
    expected = set()
    for r in rows:
        months = [{x: None if missing(r[f"m{m}_{x}"]) else r[f"m{m}_{x}"] for x in measures} for m in range(14)]
        there = [any(x is not None for x in m.values()) for m in months]
        last = next((m["current_actual_upb"] for m in reversed(months) if m["current_actual_upb"] is not None), None)
        for k, m in enumerate(months):
            if not there[k] and any(there[:k]) and any(there[k:]):
                expected.add((r["id"], k, "missing"))
            if not any(there[k:]) and last != 0:
                expected.add((r["id"], k, "overdue"))
            if there[k] and None not in m.values():
                number = lambda p: p // 100 * 12 + p % 100
                broken = {"balance": abs(m["interest_bearing_upb"] + m["current_non_interest_bearing_upb"] - m["current_actual_upb"]) > 0.005,
                          "term": m["loan_age"] + m["remaining_months_to_legal_maturity"] != r["original_loan_term"],
                          "period": number(m["monthly_reporting_period"]) - number(r["first_payment_date"]) != m["loan_age"]}
                expected |= {(r["id"], k, rule) for rule, x in broken.items() if x}
    found = review.report_audit(spark, data).collect()
    assert expected <= {(r.id, r.month, r.rule) for r in found}
    assert {(r.id, r.month, r.rule) for r in found if r.difference is None} == {x for x in expected if x[2] in ("missing", "overdue")}


def test_vintages_and_early_warning(spark, data):
    curve = review.vintage_curve(spark, data).collect()
    assert curve and all(0 <= r.shortfall <= 1 and 0 <= r.share70 <= 1 for r in curve if r.shortfall is not None)
    early = {r.h: r for r in review.early_warning_curve(spark, data).collect()}
    from ledgerlens.plans.anchor import amort_slice_metrics
    whole = amort_slice_metrics(spark, data).first()
    assert sorted(early) == list(range(1, 14)) and early[13].auprc_share == 1
    assert (early[13].auprc, early[13].auroc) == pytest.approx((whole.auprc, whole.auroc), abs=1e-6)


def test_contributions_alerts_and_holdout(spark, data, rows):
    target = {r["id"]: r["target"] for r in rows if r["split"] == "valid"}
    p = {}
    for r in scores.calibrated_scores(spark, data).collect():
        if r.split == "valid":
            p.setdefault(r.id, {})[r.detector] = r.p
    ids, values = sorted(p), {frozenset(): sum(target.values()) / len(target)}

    def value(team):
        if team not in values:
            values[team] = precision([target[i] for i in ids], [round(sum(p[i][d] for d in DETECTORS if d in team) / len(team), 9) for i in ids])
        return values[team]

    gains = dict.fromkeys(DETECTORS, 0.0)
    for order in permutations(DETECTORS):
        for k, d in enumerate(order):
            gains[d] += (value(frozenset(order[:k + 1])) - value(frozenset(order[:k]))) / 720
    found = {r.detector: r for r in review.detector_contribution(spark, data).collect()}
    assert {d: r.contribution for d, r in found.items()} == pytest.approx(gains)
    assert found["amort"].alone == pytest.approx(value(frozenset(["amort"])))

    alerts = review.alert_list(spark, data).orderBy("rank").collect()
    assert alerts and all(r.anomaly_score >= r.threshold and r.reason in (*DETECTORS, None) for r in alerts)
    assert [(-r.anomaly_score, r.id) for r in alerts] == sorted((-r.anomaly_score, r.id) for r in alerts)

    folds = {r.fold: r for r in review.fusion_holdout(spark, data).collect()}
    for fold, r in folds.items():
        own = [t for i, t in target.items() if i % 5 == fold]
        assert (r.loans, r.positives) == (len(own), sum(own))
        assert (r.auprc_out is None) == (sum(own) == 0) and r.candidate and 0 < r.auprc_in <= 1
    assert sum(r.loans for r in folds.values()) == len(target)


def test_ties_go_to_the_first_grid_point(spark, data):
    """A power doesn't change the order of scores, so the first one must win however the sums are spread."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    few = {r.detector: (r.q, r.gamma) for r in scores.calibrate_search(spark, data).collect()}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert {r.detector: (r.q, r.gamma) for r in scores.calibrate_search(spark, data).collect()} == few
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
