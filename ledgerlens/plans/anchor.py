"""Jobs around the anchor detector (the amortisation shortfall score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import metrics_with_median_fill
from .features import amort_scores


def amort_slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision and ROC area of the anchor score on valid (fitted on train).

    The minimum end-to-end slice: loan table, schedule, shortfall, train-only
    robust scaling, weighted score, ranking metrics.
    """
    valid = amort_scores(spark, data_dir, ("train", "valid")).where(F.col("split") == "valid")
    m = metrics_with_median_fill(valid, [], "amort_score", "target")
    return m.select((F.col("positives") + F.col("negatives")).alias("loans"), "positives", "auprc", "auroc")


def top_anomalous_test_loans(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n test loans with the highest anchor score; ties go to the smaller id.

    A top-n: each task keeps its n best rows before the final merge.
    """
    test = (amort_scores(spark, data_dir, ("train", "test")).where(F.col("split") == "test")
            .where(F.col("amort_score").isNotNull()))
    top = test.orderBy(F.desc("amort_score"), "id").limit(n)
    w = Window.orderBy(F.desc("amort_score"), "id")
    return top.select("id", "amort_score", F.row_number().over(w).cast("int").alias("rank"))
