"""Jobs over the table of earlier detector runs (one row per detector setting)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import trimmed
from ..sources.loans import baseline_runs


def family(model: F.Column) -> F.Column:
    """Detector family: model text before the first '(' (trimmed), or the whole model."""
    return trimmed(F.substring_index(model, "(", 1))


def best_per_algorithm(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = baseline_runs(spark, data_dir).where(F.col("auprc").isNotNull()).withColumn("family", family(F.col("model")))
    w = Window.partitionBy("family").orderBy(F.desc("auprc"), F.col("auroc").desc_nulls_last(),
                                             F.col("time_seconds").asc_nulls_last(), "model", "config")
    best = runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    r = Window.orderBy(F.desc("auprc"), "family")
    return (best.withColumn("rank", F.row_number().over(r).cast("int"))
            .select("family", "model", "config", "scaler", "auprc", "auroc", "f1", "rank",
                    (F.col("rank") <= 5).alias("top5")))


def algorithm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = baseline_runs(spark, data_dir).withColumn("base_model", family(F.col("model")))
    return runs.groupBy("base_model").agg(
        F.count("auprc").cast("long").alias("auprc_count"), F.avg("auprc").alias("auprc_mean"),
        F.stddev_samp("auprc").alias("auprc_std"), F.min("auprc").alias("auprc_min"),
        F.max("auprc").alias("auprc_max"), F.avg("time_seconds").alias("time_seconds_mean"))
