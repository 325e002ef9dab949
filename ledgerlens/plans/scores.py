"""Jobs over the detector score feed: alignment, calibration, fusion and evaluation.

The feed has one row per scored loan with six detector columns. Jobs line it
up with the loan tables, reshape it to a long ``(id, split, detector, score)``
table and key every step by detector, so the detector count never becomes a
driver loop. Per-loan intermediate tables are checkpointed once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean
from ..operators import calibration as cal
from ..operators import fusion as fu
from ..operators.metrics import comparable, ranking_metrics
from ..operators.ordering import average_rank01, cumulative_counts, fill_with_group_median
from ..session import materialize, work_dir
from ..sources.loans import DETECTORS, SPLITS, detector_scores, loans

ANCHOR = "amort"


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan: id, split, target and the six scores of its matching score row."""
    ids = loans(spark, data_dir, columns=[]).select("id", "split", "target")
    feed = detector_scores(spark, data_dir).select(
        F.col("loan_id").alias("id"), "split", *[clean(d).alias(d) for d in DETECTORS])
    return ids.join(feed, ["id", "split"], "left").select("id", "split", "target", *DETECTORS)


def to_long(wide: DataFrame, detectors=DETECTORS) -> DataFrame:
    cells = [F.struct(F.lit(d).alias("detector"), F.col(d).alias("score")) for d in detectors]
    return wide.select("id", "split", "target", F.inline(F.array(*cells)))


def score_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialised long score table ``id, split, target, detector, score``."""
    return materialize(to_long(score_matrix(spark, data_dir)))


def score_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cal.score_fill(score_long(spark, data_dir))
    return filled.select("id", "split", "detector", "score", "filled")


def rank01(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.rank01(score_long(spark, data_dir)).select("id", "split", "detector", "rank01")


def train_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.train_ecdf(score_long(spark, data_dir)).select("id", "split", "detector", "ecdf")


def tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.tail_fit(score_long(spark, data_dir))


class Calibration:
    """All calibration intermediates of one job, each materialised once."""

    def __init__(self, long: DataFrame, detectors=DETECTORS):
        """``long`` holds ``id, split, target, detector, score`` for the named detectors."""
        self.detectors = list(detectors)
        spread = cal.Distribution(long)
        self.ranked = materialize(cal.standing(long, spread))
        self.tails = materialize(cal.tail_fit(long, spread=spread))
        self.train_has = spread.fills.select("detector", F.col("train_has_value").alias("has_value")).distinct()

    def probs(self, *splits: str) -> DataFrame:
        """Tail probabilities of the splits' loans at every quantile of the grid."""
        return cal.tail_probability(self.ranked.where(F.col("split").isin(*splits)), self.tails)

    def search(self) -> DataFrame:
        valid_rank = self.ranked.where(F.col("split") == "valid")
        return cal.calibrate_search(cal.calibrated(self.probs("valid")), valid_rank, self.train_has)

    def calibrated(self) -> DataFrame:
        """``id, split, target, detector, p``."""
        choice = materialize(self.search()).select("detector", F.col("q").alias("cq"), "gamma")
        # Without a chosen quantile any will do: the rank is taken.
        tails = (self.tails.join(choice, "detector").where(F.col("q") == F.coalesce("cq", F.lit(min(cal.Q_GRID)))))
        vt = cal.calibrated(cal.tail_probability(self.ranked.where(F.col("split") != "train"), materialize(tails.select(self.tails.columns))))
        vt = vt.join(F.broadcast(choice), "detector").select(
            "id", "split", "target", "detector",
            F.when(F.col("cq").isNull(), F.col("rank01")).otherwise(F.pow("p", F.col("gamma"))).alias("p"))
        train = self.ranked.where(F.col("split") == "train").select("id", "split", "target", "detector", F.col("ecdf").alias("p"))
        return vt.unionByName(train)


def tail_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Calibration(score_long(spark, data_dir))
    return c.probs(*SPLITS).select("id", "split", "detector", "q", "prob")


def calibrate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return Calibration(score_long(spark, data_dir)).search()


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Calibration(score_long(spark, data_dir)).calibrated().select("id", "split", "detector", "p").dropDuplicates(["id", "split", "detector"])


def _wide(long: DataFrame, value: str, detectors=DETECTORS) -> DataFrame:
    return (long.groupBy("id", "split", "target").pivot("detector", list(detectors))
            .agg(F.first(value)))


def calibrated_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_wide(Calibration(score_long(spark, data_dir)).calibrated(), "p"))


def invcov_weights(wide: DataFrame, detectors=DETECTORS) -> list[float]:
    """Weights from the calibrated scores of the train loans."""
    return [float(w) for w in fu.invcov_weights(fu.sample_covariance(wide.where(F.col("split") == "train"), detectors))]


def fuse_invcov(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = calibrated_wide(spark, data_dir)
    w = invcov_weights(wide)
    return (wide.where(F.col("split") != "train")
            .select("id", "split", fu.weighted_sum(w, DETECTORS).alias("score"),
                    F.array(*[F.lit(x) for x in w]).alias("weights")))


def fuse_mean_max(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = calibrated_wide(spark, data_dir)
    return wide.where(F.col("split") != "train").select(
        "id", "split", fu.row_mean_of(DETECTORS).alias("avg"), fu.row_max_of(DETECTORS).alias("max"))


def _others():
    return [d for d in DETECTORS if d != ANCHOR]


def fuse_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = calibrated_wide(spark, data_dir)
    rows = [F.struct(F.lit(a).alias("a"), fu.anchored(ANCHOR, _others(), a).alias("score"))
            for a in fu.ANCHOR_WEIGHTS]
    return wide.where(F.col("split") != "train").select("id", "split", F.inline(F.array(*rows)))


def fuse_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = calibrated_wide(spark, data_dir)
    rows = [F.struct(F.lit(a).alias("a"), F.lit(t).alias("tau"), fu.gated(ANCHOR, _others(), a, t).alias("score"))
            for a in fu.ANCHOR_WEIGHTS for t in fu.GATES]
    return wide.where(F.col("split") != "train").select("id", "split", F.inline(F.array(*rows)))


def fuse_anchor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = calibrated_wide(spark, data_dir)
    inv = fu.weighted_sum(invcov_weights(wide), DETECTORS)
    return wide.where(F.col("split") != "train").select(
        "id", "split", F.col(ANCHOR).alias("amort_only"), (0.5 * F.col(ANCHOR) + 0.5 * inv).alias("mix"))


def rank_wide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    long = score_long(spark, data_dir)
    ranked = materialize(cal.rank01(long))
    return materialize(_wide(ranked, "rank01")), ranked


def fuse_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, _ = rank_wide(spark, data_dir)
    return wide.where(F.col("split") != "train").select(
        "id", "split", fu.row_mean_of(DETECTORS).alias("rank_mean"), fu.row_max_of(DETECTORS).alias("rank_max"),
        F.col(ANCHOR).alias("anchor_rank"))


def fuse_ap_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, ranked = rank_wide(spark, data_dir)
    ap = ranking_metrics(ranked.where(F.col("split") == "valid"), ["detector"], "rank01", "target")
    w = {r["detector"]: (r["auprc"] or 0.0) for r in ap.collect()}
    weights = [w.get(d, 0.0) for d in DETECTORS]
    total = sum(weights)
    score = fu.weighted_sum(weights, DETECTORS) / F.lit(total) if total != 0 else F.lit(None).cast("double")
    return wide.where(F.col("split") != "train").select("id", "split", score.alias("score"))


def fusion_candidates(weights: list[float]) -> list[tuple[str, Column]]:
    """Name and score of all candidates, in the order of the search, from a loan's calibrated scores."""
    return fu.candidate_columns(ANCHOR, _others(), fu.weighted_sum(weights, DETECTORS))


def candidate_rows(candidates: list[tuple[str, Column]]) -> Column:
    """Rows ``candidate, position, score`` of all candidates."""
    return F.inline(F.array(*(F.struct(F.lit(name).alias("candidate"), F.lit(i + 1).alias("position"), col.alias("score"))
                              for i, (name, col) in enumerate(candidates))))


def fusion_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All candidates scored on valid; the earliest best is applied to test and written."""
    wide = calibrated_wide(spark, data_dir)
    cands = fusion_candidates(invcov_weights(wide))
    valid = wide.where(F.col("split") == "valid").select("target", candidate_rows(cands))
    m = materialize(ranking_metrics(valid, ["candidate", "position"], "score", "target"))
    best = m.agg(F.max_by("position", F.struct(comparable("auprc"), -F.col("position")))).first()[0]
    result = m.select("candidate", F.col("position").cast("int").alias("position"), "auprc", "auroc",
                      (F.col("position") == F.lit(best)).alias("chosen"))
    out_dir = out_dir or work_dir(spark, "fusion_search")
    score = cands[best - 1][1] if best else F.lit(None).cast("double")
    (wide.where(F.col("split") == "test").select("id", score.alias("anomaly_score"))
     .write.mode("errorifexists").option("header", True).csv(f"{out_dir}/test_scores"))
    return result


# ---- evaluation of the raw scores --------------------------------------------------------------

def _valid_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_long(spark, data_dir).where(F.col("split") == "valid")


def raw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector: metrics of the valid scores after median fill; NULL-only detectors flagged."""
    valid = _valid_long(spark, data_dir)
    filled = fill_with_group_median(valid, ["detector"], "score", default=0.0)
    m = ranking_metrics(filled, ["detector"], "score", "target")
    hv = cal.has_values(valid, ["detector"])
    return m.join(F.broadcast(hv), "detector")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    m = raw_metrics(spark, data_dir)
    return m.select("detector", "positives",
                    F.when(F.col("positives") == 0, F.lit(None).cast("double"))
                    .when(~F.col("has_value"), F.lit(0.0)).otherwise(F.col("auprc")).alias("auprc"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_metrics(spark, data_dir).select("detector", "auroc")


def best_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_metrics(spark, data_dir).select("detector", "best_f1", "threshold")


def score_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS distance between the valid and test distributions of each detector."""
    from ..operators.profiling import ks_from_cumulative
    feed = detector_scores(spark, data_dir)
    cells = [F.struct(F.lit(d).alias("detector"), clean(d).alias("score")) for d in DETECTORS]
    long = (feed.where(F.col("split").isin("valid", "test"))
            .select("split", F.inline(F.array(*cells))).where(F.col("score").isNotNull()))
    cum = cumulative_counts(long, ["detector"], "score", {
        "a": F.when(F.col("split") == "valid", 1).otherwise(0),
        "b": F.when(F.col("split") == "test", 1).otherwise(0)})
    ks = ks_from_cumulative(cum, ["detector"])
    dets = spark.createDataFrame([(d,) for d in DETECTORS], "detector string")
    return dets.join(ks, "detector", "left").select(
        "detector", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_test"), "statistic", "p_value")


def approx_rank01(spark: SparkSession, data_dir: str, grid: int = 2000, accuracy: int = 100_000) -> DataFrame:
    """Within-split rank01 of the anchor score from a quantile sketch (error about 1/grid).

    One sketch aggregate per split, then a narrow projection: no sort, window
    or join of loan rows. L and U, the shares below and at-or-below a score,
    come from the sketch; ``r = (n*(L+U)/2 - 1/2) / (n - 1)``.
    """
    feed = detector_scores(spark, data_dir).select("loan_id", "split", clean(ANCHOR).alias("s"))
    from ..operators.ordering import exact_median
    med = exact_median(feed, ["split"], "s", "_med")
    feed = (feed.join(F.broadcast(med), "split", "left")
            .withColumn("s", F.coalesce("s", "_med", F.lit(0.0))).drop("_med"))
    probs = [i / grid for i in range(grid + 1)]
    sketch = feed.groupBy("split").agg(F.percentile_approx("s", probs, accuracy).alias("qs"),
                                       F.count(F.lit(1)).alias("n"))
    j = feed.join(F.broadcast(sketch), "split")
    lo = F.size(F.filter("qs", lambda v: v < F.col("s"))) / F.lit(float(grid + 1))
    hi = F.size(F.filter("qs", lambda v: v <= F.col("s"))) / F.lit(float(grid + 1))
    n = F.col("n").cast("double")
    r = F.when(n > 1, (n * (lo + hi) / 2 - 0.5) / (n - 1)).otherwise(F.lit(0.0))
    return j.select("loan_id", "split", F.least(F.greatest(r, F.lit(0.0)), F.lit(1.0)).alias("rank01"))


def export_test_scores(spark: SparkSession, data_dir: str, column: str = ANCHOR,
                       out_dir: str | None = None) -> DataFrame:
    """One score per distinct test loan from a chosen detector column, written as CSV and read back."""
    from ..sources.sinks import write_csv_checked
    ids = loans(spark, data_dir, ("test",), columns=[]).select("id")
    feed = (detector_scores(spark, data_dir).where(F.col("split") == "test")
            .select(F.col("loan_id").alias("id"), clean(column).alias("anomaly_score")))
    out = ids.join(feed, "id", "left")
    return write_csv_checked(out, out_dir or work_dir(spark, "export_test_scores"))


def upsert_detector_scores(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feed into a current-score table keyed by (loan_id, split); latest scoring wins."""
    from ..sources.sinks import upsert_latest
    feed = spark.read.parquet(f"{data_dir.rstrip('/')}/detector_scores.parquet")
    table_dir = table_dir or work_dir(spark, "current_scores")
    upsert_latest(feed, table_dir)
    return upsert_latest(feed, table_dir)
