"""Ranking metrics of a score against a 0/1 label, per group, in one pass.

From ``cumulative_counts`` over distinct scores (positives and negatives at
and below each score):

* average precision: sum over distinct s of ``pos(s)/P * TP(>=s)/(TP(>=s)+FP(>=s))``
  (uninterpolated, steps at distinct scores);
* ROC area: sum of ``pos(s) * (neg(<s) + neg(s)/2) / (P*N)`` (ties count half);
* best F1 over thresholds ``score >= s``, with the largest s reaching it.

No global sort: the grouping keys can be detectors, grid points or variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import cumulative_counts, fill_with_group_median


def comparable(metric: str) -> Column:
    """A metric for finding the best row: sums differ in their last bits with the order of addition, which must not decide ties."""
    return F.coalesce(F.round(metric, 9), F.lit(-1.0))


def ranking_metrics(df: DataFrame, keys: Sequence[str], score: str = "score",
                    label: str = "target") -> DataFrame:
    """``keys, positives, negatives, auprc, auroc, best_f1, threshold`` per group.

    Rows with a NULL label or score are ignored; fill scores first if needed.
    auprc/best_f1 are NULL without positives, auroc without both classes.
    """
    rows = df.where(F.col(label).isNotNull())
    cum = cumulative_counts(rows, keys, score, {
        "pos": F.when(F.col(label) == 1, 1).otherwise(0),
        "neg": F.when(F.col(label) == 1, 0).otherwise(1)})
    p, n = F.col("total_pos"), F.col("total_neg")
    tp = p - F.col("below_pos")
    fp = n - F.col("below_neg")
    prec = tp / (tp + fp)
    rec = F.when(p > 0, tp / p)
    f1 = 2 * prec * rec / (prec + rec + 1e-10)
    agg = (cum.groupBy(*keys)
           .agg(F.first("total_pos").alias("positives"), F.first("total_neg").alias("negatives"),
                F.sum(F.when(p > 0, F.col("pos") / p * prec)).alias("_ap"),
                F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") / 2.0)).alias("_roc"),
                F.max(F.struct(f1.alias("f1"), F.col(score).alias("s"))).alias("_best")))
    return agg.select(
        *keys,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(F.col("positives") > 0, F.coalesce(F.col("_ap"), F.lit(0.0))).alias("auprc"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_roc") / (F.col("positives") * F.col("negatives"))).alias("auroc"),
        F.when(F.col("positives") > 0, F.col("_best.f1")).alias("best_f1"),
        F.when(F.col("positives") > 0, F.col("_best.s")).alias("threshold"))


def precision_of_powers(df: DataFrame, keys: Sequence[str], score: str, label: str, powers: Sequence[float]) -> DataFrame:
    """``keys, gamma, auprc``: average precision of a score from 0 to 1 raised to each power.

    Powers keep the order, so the scores are counted and sorted once for all of them. Only
    neighbours that rounding makes equal count as one score for that power.
    """
    cum = cumulative_counts(df.where(F.col(label).isNotNull()), keys, score, {
        "pos": F.when(F.col(label) == 1, 1).otherwise(0),
        "neg": F.when(F.col(label) == 1, 0).otherwise(1)}, neighbours=True)

    def cell(g):
        power = F.pow(score, F.lit(g))
        apart = (F.pow("previous", F.lit(g)) < power) & (F.pow("next", F.lit(g)) > power)
        # Scores at the edge of a sorted bucket have an unknown neighbour.
        return F.struct(F.lit(g).alias("gamma"), F.when(~F.coalesce(apart, F.lit(False)), power).alias("tie"))

    tp, fp = F.col("total_pos") - F.col("below_pos"), F.col("total_neg") - F.col("below_neg")
    rows = cum.select(*keys, "pos", "total_pos", tp.alias("tp"), fp.alias("fp"), F.inline(F.array(*[cell(float(g)) for g in powers])))
    met = rows.groupBy(*keys, "gamma", "tie").agg(
        F.first("total_pos").alias("p"), F.sum("pos").alias("pos"), F.max("tp").alias("tp"), F.max("fp").alias("fp"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("apart"))
    part = F.when(F.col("tie").isNull(), F.col("apart")).otherwise(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    return met.groupBy(*keys, "gamma").agg(F.when(F.first("p") > 0, F.sum(part) / F.first("p")).alias("auprc"))


def metrics_with_median_fill(df: DataFrame, keys: Sequence[str], score: str = "score",
                             label: str = "target") -> DataFrame:
    """Metrics after a NULL score takes its group's median (0 when a group has none)."""
    filled = fill_with_group_median(df, keys, score, default=0.0)
    return ranking_metrics(filled, keys, score, label)
