"""Small fusion experiments on valid: shortfall plus payment irregularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import amortization as am
from ..operators.metrics import ranking_metrics
from ..operators.ordering import average_rank01, fill_with_group_median
from ..session import materialize
from ..sources.loans import loans
from .features import shortfall_state


def amort_irregularity_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-weighted rank fusion of the scaled shortfall mean and late-month irregularity."""
    state = shortfall_state(spark, data_dir)
    valid = loans(spark, data_dir, ("valid",))
    sf = am.with_shortfall(valid, ("id", "split", "target"))
    irr = am.payment_irregularity(valid).select("id", F.col("irregularity_log").alias("b"))
    base = materialize(sf.select("id", "split", "target", state.scaled("amort_short_mean").alias("a"))
                       .join(irr, "id"))
    long = base.select("id", "split", "target", F.inline(F.array(
        F.struct(F.lit("amort").alias("detector"), F.col("a").alias("score")),
        F.struct(F.lit("irregularity").alias("detector"), F.col("b").alias("score")))))
    filled = fill_with_group_median(long, ["detector"], "score")
    m = {r["detector"]: r["auprc"] or 0.0 for r in ranking_metrics(filled, ["detector"], "score").collect()}
    ranked = average_rank01(filled, ["detector"], "score", "r")
    wa, wb = m.get("amort", 0.0), m.get("irregularity", 0.0)
    fused = (ranked.groupBy("id", "target")
             .agg(F.sum(F.when(F.col("detector") == "amort", F.lit(wa)).otherwise(F.lit(wb)) * F.col("r")).alias("s"))
             .select(F.lit("fused").alias("detector"), "target",
                     (F.col("s") / F.lit(wa + wb) if wa + wb else F.lit(None).cast("double")).alias("score")))
    allm = ranking_metrics(filled.select("detector", "target", "score").unionByName(fused), ["detector"], "score")
    base_ap = m.get("amort")
    return allm.select("detector", "auprc", "auroc",
                       ((F.col("auprc") / F.lit(base_ap) - 1) * 100 if base_ap else F.lit(None).cast("double"))
                       .alias("gain_pct"))
