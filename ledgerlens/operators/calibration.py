"""Detector-score calibration: fill, within-split ranks, train ECDF, Hill tails, grid search.

Scores live in a long table ``(id, split, target, detector, score)``; every
step is keyed by detector (and split or grid point), so the whole grid is one
set of grouped jobs rather than a driver loop over detectors. Ranks, shares and
tails all follow from one count of the distinct scores, their ``Distribution``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.loans import SPLITS
from .metrics import comparable, precision_of_powers, ranking_metrics
from .ordering import cumulative_counts, fill_with_group_median

Q_GRID = (0.85, 0.90, 0.95, 0.97, 0.98)
GAMMA_GRID = (1.0, 1.1, 1.25, 1.4, 1.6)
MIN_EXCEEDANCES = 10


class Distribution:
    """How the known scores of each detector spread over the splits, counted once.

    ``counts`` has, per detector and distinct score, the rows of each split at and below it.
    ``fills`` has one row per detector and split: its rows, those without a score, the median
    that stands in for them, and where this median lies among the known scores.
    """

    def __init__(self, long: DataFrame):
        self.counts = materialize(cumulative_counts(
            long, ["detector"], "score", {s: F.when(F.col("split") == s, 1).otherwise(0) for s in SPLITS}))
        sizes = long.groupBy("detector", "split").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("score").isNull(), 1)).alias("missing"))
        sizes = (sizes.join(self._medians(), ["detector", "split"], "left")
                 .withColumn("has_value", F.col("n") > F.col("missing"))
                 .withColumn("median", F.coalesce("median", F.lit(0.0))))
        sizes = materialize(sizes)
        train = sizes.where(F.col("split") == "train").select(
            "detector", *[F.col(c).alias(f"train_{c}") for c in ("n", "missing", "median", "has_value")])
        own = sum((F.when(F.col("split") == s, F.col(s)).otherwise(0) for s in SPLITS), F.lit(0))
        near = self.counts.select("detector", "score", *SPLITS).join(F.broadcast(sizes.select("detector", "split", "median")), "detector")
        near = near.groupBy("detector", "split").agg(
            F.sum(F.when(F.col("score") < F.col("median"), own)).alias("below"),
            F.sum(F.when(F.col("score") == F.col("median"), own)).alias("at"),
            F.sum(F.when(F.col("score") <= F.col("median"), F.col("train"))).alias("train_upto"))
        self.fills = materialize(
            sizes.join(near, ["detector", "split"], "left").join(train, "detector", "left")
            .fillna(0, ["below", "at", "train_upto"]).fillna(False, ["train_has_value"]))

    def _medians(self) -> DataFrame:
        def holds(s, side):
            position = side(F.lit(0.5) * (F.col(f"total_{s}") - 1))
            return (position >= F.col(f"below_{s}")) & (position < F.col(f"below_{s}") + F.col(s))
        cells = [F.struct(F.lit(s).alias("split"), F.when(holds(s, F.floor), F.col("score")).alias("lo"),
                          F.when(holds(s, F.ceil), F.col("score")).alias("hi")) for s in SPLITS]
        middle = self.counts.where(reduce(or_, [holds(s, side) for s in SPLITS for side in (F.floor, F.ceil)]))
        return (middle.select("detector", F.inline(F.array(*cells))).groupBy("detector", "split")
                .agg((F.max("lo") + (F.max("hi") - F.max("lo")) * 0.5).alias("median")))

    def places(self) -> DataFrame:
        """``detector, split, score, rank01, ecdf`` of the known scores."""
        cells = [F.struct(F.lit(s).alias("split"), F.col(f"below_{s}").alias("below"), F.col(s).alias("at")) for s in SPLITS]
        known = self.counts.select("detector", "score", (F.col("below_train") + F.col("train")).alias("train_upto"), F.inline(F.array(*cells)))
        return _placed(known.where("at > 0").join(F.broadcast(self.fills.drop("below", "at", "train_upto")), ["detector", "split"]))

    def train(self) -> DataFrame:
        """``detector, score, c, before, n``: train scores, medians for missing ones, with the rows at and before them."""
        fill = self.fills.where(F.col("split") == "train")
        known = self.counts.where("train > 0").join(F.broadcast(fill.select("detector", "n", "missing", "median")), "detector").select(
            "detector", "score", F.col("train").alias("c"),
            (F.col("below_train") + F.when(F.col("median") < F.col("score"), F.col("missing")).otherwise(0)).alias("before"), "n")
        return known.unionByName(fill.where("missing > 0").select(
            "detector", F.col("median").alias("score"), F.col("missing").alias("c"), F.col("train_upto").alias("before"), "n"))


def _placed(df: DataFrame) -> DataFrame:
    """Ranks and train shares of scores; missing scores count at their split's median."""
    score, none = F.col("score"), F.lit(0)
    below = F.col("below") + F.when(F.col("median") < score, F.col("missing")).otherwise(none)
    at = F.col("at") + F.when(F.col("median") == score, F.col("missing")).otherwise(none)
    upto = F.col("train_upto") + F.when(F.col("train_median") <= score, F.col("train_missing")).otherwise(none)
    return df.select("detector", "split", "score",
                     F.when(F.col("has_value"), (below + (at + 1) / 2.0 - 1) / (F.col("n") - 1 + 1e-12)).otherwise(F.lit(0.0)).alias("rank01"),
                     F.when(F.col("train_has_value"), upto / (F.col("train_n") + 1e-12)).otherwise(F.lit(0.5)).alias("ecdf"))


def standing(long: DataFrame, spread: Distribution | None = None) -> DataFrame:
    """``long`` with filled scores and the columns ``filled``, ``rank01`` and ``ecdf``."""
    spread = spread or Distribution(long)
    gaps = _placed(spread.fills.withColumn("score", F.col("median"))).select(
        "detector", "split", F.col("score").alias("_score"), F.col("rank01").alias("_rank01"), F.col("ecdf").alias("_ecdf"))
    return (long.join(spread.places(), ["detector", "split", "score"], "left").join(F.broadcast(gaps), ["detector", "split"])
            .select(*[c for c in long.columns if c != "score"], F.coalesce("score", "_score").alias("score"), F.col("score").isNull().alias("filled"),
                    F.coalesce("rank01", "_rank01").alias("rank01"), F.coalesce("ecdf", "_ecdf").alias("ecdf")))


def score_fill(long: DataFrame) -> DataFrame:
    """NULL score -> median of the detector's non-NULL scores in the same split (0 if none)."""
    return fill_with_group_median(long, ["detector", "split"], "score", default=0.0, flag="filled")


def has_values(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    return long.groupBy(*keys).agg((F.count("score") > 0).alias("has_value"))


def rank01(long: DataFrame) -> DataFrame:
    """Within-split average rank scaled to [0, 1]; 0 for a detector with no value in the split."""
    return standing(long).drop("ecdf")


def train_ecdf(long: DataFrame) -> DataFrame:
    """Share of (filled) train scores at or below each loan's filled score; 0.5 without train values."""
    return standing(long).drop("rank01")


def tail_fit(long: DataFrame, q_grid: Sequence[float] = Q_GRID, spread: Distribution | None = None) -> DataFrame:
    """``detector, q, u, exceedances, alpha``: threshold order statistic and Hill tail index on train."""
    spread = spread or Distribution(long)
    ref = spread.train()
    cells = [F.struct(F.lit(float(q)).alias("q"), F.floor(F.lit(float(q)) * (F.col("n") - 1)).alias("position")) for q in q_grid]
    lowest = F.floor(F.lit(float(min(q_grid))) * (F.col("n") - 1))
    top = ref.where(F.col("before") + F.col("c") > lowest)
    u = materialize(top.select("*", F.inline(F.array(*cells)))
                    .where((F.col("position") >= F.col("before")) & (F.col("position") < F.col("before") + F.col("c")))
                    .select("detector", "q", F.col("score").alias("u")))
    excess = F.log(F.col("score") / (F.col("u") + 1e-12) + 1e-12)
    exc = (top.join(F.broadcast(u), "detector")
           .where(F.col("score") > F.col("u"))
           .groupBy("detector", "q")
           .agg(F.sum("c").alias("exceedances"),
                (F.sum(F.col("c") * excess) / F.sum(F.when(excess.isNotNull(), F.col("c")))).alias("_mlog")))
    alpha = 1.0 / (F.col("_mlog") + 1e-12)
    full = (spread.fills.select("detector", "train_has_value").distinct()
            .withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in q_grid]))))
    res = full.join(u, ["detector", "q"], "left").join(exc, ["detector", "q"], "left")
    ok = (F.col("train_has_value") & (F.coalesce("exceedances", F.lit(0)) >= MIN_EXCEEDANCES)
          & ~F.isnan(alpha) & (alpha > 0) & (alpha < float("inf")))
    return res.select("detector", "q",
                      F.when(F.col("train_has_value"), F.col("u")).otherwise(F.lit(0.0)).alias("u"),
                      F.coalesce("exceedances", F.lit(0)).cast("long").alias("exceedances"),
                      F.when(ok, alpha).alias("alpha"))


def tail_probability(filled_ranked: DataFrame, tails: DataFrame) -> DataFrame:
    """Per loan, detector and q: tail probability of its filled score (rank01 when alpha is NULL).

    ``filled_ranked`` carries ``score`` (filled) and ``rank01``.
    """
    x = filled_ranked.join(F.broadcast(tails.select("detector", "q", "u", "alpha")), "detector")
    xmin = (x.where(F.col("score") <= F.col("u")).groupBy("detector", "q", "split")
            .agg(F.min("score").alias("xmin")))
    x = x.join(F.broadcast(xmin), ["detector", "q", "split"], "left")
    q, u, a, s = F.col("q"), F.col("u"), F.col("alpha"), F.col("score")
    below = q * (s - F.col("xmin")) / (u - F.col("xmin") + 1e-12)
    above = 1 - q * F.pow(F.greatest(s / (u + 1e-12), F.lit(1e-12)), -a)
    above = F.least(F.greatest(above, q + 1e-6), F.lit(1 - 1e-9))
    prob = F.when(a.isNull(), F.col("rank01")).when(s <= u, below).otherwise(above)
    return x.withColumn("prob", prob)


def calibrated(probs: DataFrame) -> DataFrame:
    """``p = clip(max(ecdf, prob), 0, 1)``, before any power."""
    return probs.withColumn("p", F.least(F.greatest(F.greatest("ecdf", "prob"), F.lit(0.0)), F.lit(1.0)))


def calibrate_search(valid: DataFrame, valid_rank: DataFrame, train_has: DataFrame,
                     q_grid: Sequence[float] = Q_GRID, gamma_grid: Sequence[float] = GAMMA_GRID) -> DataFrame:
    """First (q, gamma) in grid order with the highest validation average precision, per detector."""
    best = best_grid_points(valid, [], q_grid, gamma_grid)
    unfitted = valid_rank.join(F.broadcast(train_has.where(~F.col("has_value")).select("detector")), "detector")
    fallback = ranking_metrics(unfitted, ["detector"], "rank01", "target").select(
        "detector", F.col("auprc").alias("_rank_ap"))
    return (train_has.join(best, "detector", "left").join(fallback, "detector", "left")
            .select("detector",
                    F.when(F.col("has_value"), F.col("b.q")).alias("q"),
                    F.when(F.col("has_value"), F.col("b.gamma")).alias("gamma"),
                    F.when(F.col("has_value"), F.col("b.auprc")).otherwise(F.col("_rank_ap")).alias("auprc")))


def best_grid_points(valid: DataFrame, keys: Sequence[str], q_grid: Sequence[float] = Q_GRID,
                     gamma_grid: Sequence[float] = GAMMA_GRID) -> DataFrame:
    """``keys, detector, b``: the first grid point (q, gamma, auprc) with the highest average precision.

    ``valid`` holds the calibrated scores ``p`` of each q; gamma is the power they are raised to.
    """
    m = precision_of_powers(valid, [*keys, "detector", "q"], "p", "target", gamma_grid)
    qpos = F.array_position(F.array(*[F.lit(float(q)) for q in q_grid]), F.col("q"))
    gpos = F.array_position(F.array(*[F.lit(float(g)) for g in gamma_grid]), F.col("gamma"))
    m = m.withColumn("_order", qpos * 100 + gpos)
    return (m.groupBy(*keys, "detector")
            .agg(F.max_by(F.struct("q", "gamma", "auprc"), F.struct(comparable("auprc"), -F.col("_order"))).alias("b")))
