"""Repayment-schedule signals: how far each loan's principal run-off lags its annuity.

For month t >= 1, the schedule starts from last month's interest-bearing
balance B, this month's rate r (annual percent / 1200) and remaining term n:
``payment = B*r*(1+r)^n/((1+r)^n - 1)`` (``B/(n+eps)`` when r <= 0) and the
expected principal is ``max(payment - r*B, 0)``. All of it is row-local
column arithmetic over the month columns; nothing shuffles. Each signal is
built in staged projections (inputs, monthly terms, loan summary) so every
monthly term is evaluated once and the plan stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_double, all_not_null, clean, count_true, row_mean, row_pop_std
from ..functions.panel import panel_columns

EPS = 1e-9
IB_UPB = "interest_bearing_upb"
RATE = "current_interest_rate"
REMAINING = "remaining_months_to_legal_maturity"
ACTUAL_UPB = "current_actual_upb"
NON_INTEREST_UPB = "current_non_interest_bearing_upb"
SHORTFALL_COLUMNS = ("amort_short_mean", "amort_short_70", "amort_short_50")
KEEP = ("id", "split")


def _series(df: DataFrame, measure: str) -> dict[int, Column]:
    """month -> cleaned column, for the measure named exactly ``measure``."""
    return {m: clean(c) for m, c in panel_columns(df.schema).get(measure, [])}


def expected_principal(b: Column, rate_pct: Column, remaining: Column) -> Column:
    """Scheduled principal for one month; NULL when any input is NULL."""
    r = rate_pct / 1200.0
    n = F.when(remaining.isNotNull(), F.greatest(remaining, F.lit(1.0)))
    growth = F.pow(1 + r, n)
    payment = F.when(r > 0, b * r * growth / (growth - 1)).otherwise(b / (n + EPS))
    return F.when(b.isNotNull() & r.isNotNull() & n.isNotNull(), F.greatest(payment - r * b, F.lit(0.0)))


def _schedule_inputs(df: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, list[int], list[int]]:
    ib, rate, rem = _series(df, IB_UPB), _series(df, RATE), _series(df, REMAINING)
    # A panel without monthly rates or terms follows the loan's original ones.
    if not rate and "original_interest_rate" in df.columns:
        rate = {t: clean("original_interest_rate") for t in ib}
    if not rem and "original_loan_term" in df.columns:
        rem = {t: clean("original_loan_term") - t for t in ib}
    months = [t for t in sorted(ib) if t - 1 in ib and t in rate and t in rem]
    staged = df.select(*keep, *[ib[t].alias(f"_b{t}") for t in sorted(ib)],
                       *[rate[t].alias(f"_r{t}") for t in months],
                       *[rem[t].alias(f"_n{t}") for t in months])
    return staged, months, sorted(ib)


def with_expected_principal(df: DataFrame, keep: Sequence[str] = KEEP) -> tuple[DataFrame, list[int]]:
    """``keep``, balances ``_b<t>`` and expected principal ``_e<t>`` for each month t >= 1."""
    staged, months, balance_months = _schedule_inputs(df, keep)
    out = staged.select(*keep, *[F.col(f"_b{t}") for t in balance_months],
                        *[expected_principal(F.col(f"_b{t - 1}"), F.col(f"_r{t}"), F.col(f"_n{t}")).alias(f"_e{t}")
                          for t in months])
    return out, months


def scheduled_principal(df: DataFrame) -> DataFrame:
    """One row per loan and month t >= 1: ``month, expected_principal``."""
    staged, months = with_expected_principal(df)
    rows = [F.struct(F.lit(t).alias("month"), F.col(f"_e{t}").alias("expected_principal")) for t in months]
    return staged.select(*KEEP, F.inline(F.array(*rows)))


def applicable(df: DataFrame) -> Column:
    """Fixed-rate, amortising loans only: FRM (exact, upper-cased), not interest-only, not balloon.

    A NULL product type is not applicable; NULL flags pass; absent columns pass.
    """
    cols = set(df.columns)
    cond = F.lit(True)
    if "product_type" in cols:
        cond = cond & F.coalesce(F.upper(F.col("product_type")) == "FRM", F.lit(False))
    for flag in ("interest_only_flag", "balloon_indicator"):
        if flag in cols:
            cond = cond & F.coalesce(F.upper(F.col(flag)) != "Y", F.lit(True))
    return cond


def monthly_shortfall(df: DataFrame, keep: Sequence[str] = KEEP) -> tuple[DataFrame, list[int]]:
    """``keep``, ``_ok`` (applicable), and per month t expected ``_e``, repaid ``_o`` and missing share ``_s``."""
    keep = list(keep)
    flagged = df.select(*keep, applicable(df).alias("_ok"), *[c for c in df.columns if c not in keep])
    staged, months = with_expected_principal(flagged, keep + ["_ok"])
    paid = {t: F.greatest(F.col(f"_b{t - 1}") - F.col(f"_b{t}"), F.lit(0.0)) for t in months}
    terms = []
    for t in months:
        e = F.col(f"_e{t}")
        share = F.least(F.greatest((e - paid[t]) / (F.abs(e) + EPS), F.lit(0.0)), F.lit(1.0))
        known = e.isNotNull() & F.col(f"_b{t - 1}").isNotNull() & F.col(f"_b{t}").isNotNull()
        terms += [e, paid[t].alias(f"_o{t}"), F.when(known, share).alias(f"_s{t}")]
    return staged.select(*keep, "_ok", *terms), months


def shortfall_signals(months: Sequence[int]) -> tuple[Column, Column, Column]:
    """Mean shortfall and the shares of months above 0.7 and 0.5, over ``_s`` of these months."""
    s = [F.col(f"_s{t}") for t in months]
    signals = F.when(all_not_null(s), row_mean(s)), count_true([x > 0.7 for x in s]) / float(len(s)), count_true([x > 0.5 for x in s]) / float(len(s))
    return tuple(F.when(F.col("_ok"), x).otherwise(F.lit(0.0)) for x in signals)


def with_shortfall(df: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``keep`` plus the four shortfall signals of each loan.

    ``S_t = clip((E_t - O_t)/(|E_t| + eps), 0, 1)`` with ``O_t`` the principal
    actually repaid; the mean is NULL if any month is NULL, the shares count a
    NULL month as not short. Loans that are not fixed-rate amortising get 0.
    """
    monthly, months = monthly_shortfall(df, keep)
    return monthly.select(*keep, *[x.alias(n) for x, n in zip(shortfall_signals(months), SHORTFALL_COLUMNS, strict=True)],
                          F.when(F.col("_ok"), 0).otherwise(1).alias("amort_mask_not_applicable"))


def amort_shortfall(df: DataFrame) -> DataFrame:
    """Per loan: mean shortfall, shares of months above 0.7 and 0.5, not-applicable flag."""
    return with_shortfall(df)


def with_current_shortfall(df: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``keep`` plus the current-balance shortfall: missing balance and rate 0, term 1, no mask.

    Only the measure named exactly ``interest_bearing_upb`` is read.
    """
    keep = list(keep)
    ib = _series(df, IB_UPB)
    rate, rem = _series(df, RATE), _series(df, REMAINING)
    months = [t for t in sorted(ib) if t - 1 in ib]
    if not months:
        return df.select(*keep, *[F.lit(0.0).alias(n) for n in SHORTFALL_COLUMNS])
    stage1 = df.select(*keep,
                       *[F.coalesce(ib[t], F.lit(0.0)).alias(f"_p{t}") for t in sorted(ib)],
                       *[(F.coalesce(rate.get(t, null_double()), F.lit(0.0)) / 1200.0).alias(f"_r{t}") for t in months],
                       *[F.greatest(F.coalesce(rem.get(t, null_double()), F.lit(1.0)), F.lit(1.0)).alias(f"_n{t}")
                         for t in months])
    exp_cols = []
    for t in months:
        p, r, n = F.col(f"_p{t}"), F.col(f"_r{t}"), F.col(f"_n{t}")
        growth = F.pow(1 + r, n)
        exp_cols.append(F.greatest(p * r * growth / F.greatest(growth - 1, F.lit(1e-12)) - r * p,
                                   F.lit(0.0)).alias(f"_e{t}"))
    stage2 = stage1.select(*keep, *[F.col(f"_p{t}") for t in sorted(ib)], *exp_cols)
    terms = []
    for t in months:
        e = F.col(f"_e{t}")
        observed = F.greatest(F.col(f"_p{t - 1}") - F.col(f"_p{t}"), F.lit(0.0))
        terms.append(F.least(F.greatest((e - observed) / (e + 1e-6), F.lit(0.0)), F.lit(1.0)).alias(f"_s{t}"))
    stage3 = stage2.select(*keep, *terms)
    s_cols = [F.col(f"_s{t}") for t in months]
    k = float(len(s_cols))
    return stage3.select(*keep, row_mean(s_cols).alias("amort_short_mean"),
                         (count_true([x > 0.7 for x in s_cols]) / k).alias("amort_short_70"),
                         (count_true([x > 0.5 for x in s_cols]) / k).alias("amort_short_50"))


def amort_shortfall_current(df: DataFrame) -> DataFrame:
    return with_current_shortfall(df)


def with_balance_features(df: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``keep`` plus balance run-off, balance volatility and balance-to-original ratio."""
    keep = list(keep)
    u = [c for _, c in sorted(_series(df, ACTUAL_UPB).items())]
    stage = df.select(*keep, *[x.alias(f"_u{i}") for i, x in enumerate(u)], clean("original_upb").alias("_upb"))
    uc = [F.col(f"_u{i}") for i in range(len(u))]
    return stage.select(*keep,
                        ((uc[0] - uc[-1]) / (uc[0] + 1)).alias("balance_change_rate"),
                        F.when(all_not_null(uc), row_pop_std(uc) / (row_mean(uc) + 1)).alias("balance_volatility"),
                        (uc[0] / (F.col("_upb") + 1)).alias("upb_ratio"))


def balance_features(df: DataFrame) -> DataFrame:
    """Balance features together with the current-balance shortfall, per loan.

    Both halves are projections of the same rows; they are computed in one
    scan by carrying the shortfall's inputs through the same projection.
    """
    keep = list(KEEP)
    bal = with_balance_features(df, keep + [c for c in df.columns if c not in keep])
    return with_current_shortfall(bal, keep + ["balance_change_rate", "balance_volatility", "upb_ratio"])


def irregularity_column(df: DataFrame, months=(10, 11, 12, 13)) -> Column:
    """Mean deferred (non-interest-bearing) balance over the given months, missing as 0."""
    s = _series(df, NON_INTEREST_UPB)
    vals = [F.coalesce(s[m], F.lit(0.0)) if m in s else F.lit(0.0) for m in months]
    return row_mean(vals)


def payment_irregularity(df: DataFrame, log: bool = True) -> DataFrame:
    irr = irregularity_column(df)
    return df.select("id", "split", irr.alias("irregularity"),
                     (F.log1p(irr) if log else irr).alias("irregularity_log"))
