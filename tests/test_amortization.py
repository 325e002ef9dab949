"""The annuity schedule and shortfall on hand-checked loans."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.operators import amortization as am


def _loan(spark, rows):
    cols = ["id long", "split string", "product_type string",
            "m0_interest_bearing_upb double", "m1_interest_bearing_upb double", "m2_interest_bearing_upb double",
            "m1_current_interest_rate double", "m2_current_interest_rate double",
            "m1_remaining_months_to_legal_maturity double", "m2_remaining_months_to_legal_maturity double"]
    return spark.createDataFrame(rows, ", ".join(cols))


def annuity_principal(b, rate_pct, n):
    r = rate_pct / 1200
    pay = b * r * (1 + r) ** n / ((1 + r) ** n - 1)
    return max(pay - r * b, 0.0)


def test_expected_principal_matches_the_annuity_formula(spark):
    # 100,000 at 6 % over 360 months pays 599.55 a month, 500.00 of it interest
    e1 = annuity_principal(100_000, 6.0, 360)
    assert math.isclose(e1, 99.55, abs_tol=0.01)
    b1 = 100_000 - e1
    e2 = annuity_principal(b1, 6.0, 359)
    df = _loan(spark, [(1, "train", "FRM", 100_000.0, b1, b1 - e2, 6.0, 6.0, 360.0, 359.0)])
    staged, months = am.with_expected_principal(df)
    row = staged.first()
    assert months == [1, 2]
    assert math.isclose(row["_e1"], e1, rel_tol=1e-12) and math.isclose(row["_e2"], e2, rel_tol=1e-12)


def test_shortfall_of_on_schedule_and_stalled_loans(spark):
    e1 = annuity_principal(100_000, 6.0, 360)
    b1 = 100_000 - e1
    e2 = annuity_principal(b1, 6.0, 359)
    rows = [
        (1, "train", "FRM", 100_000.0, b1, b1 - e2, 6.0, 6.0, 360.0, 359.0),            # pays as scheduled
        (2, "train", "FRM", 100_000.0, 100_000.0, 100_000.0, 6.0, 6.0, 360.0, 359.0),   # stops paying
        (3, "train", "ARM", 100_000.0, 100_000.0, 100_000.0, 6.0, 6.0, 360.0, 359.0),   # not amortising: masked
        (4, "train", "FRM", 100_000.0, None, 99_900.0, 6.0, 6.0, 360.0, 359.0),         # a missed report
    ]
    out = {r["id"]: r for r in am.with_shortfall(_loan(spark, rows)).collect()}
    assert out[1]["amort_short_mean"] < 1e-9 and out[1]["amort_short_50"] == 0.0
    assert math.isclose(out[2]["amort_short_mean"], 1.0) and out[2]["amort_short_70"] == 1.0
    assert out[3]["amort_short_mean"] == 0.0 and out[3]["amort_mask_not_applicable"] == 1
    assert out[4]["amort_short_mean"] is None and out[4]["amort_short_70"] == 0.0
