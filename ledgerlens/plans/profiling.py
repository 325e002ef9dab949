"""Profiling jobs over the loan splits, and the whole report that writes them all."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.panel import numeric_columns, string_columns
from ..operators import profiling as pr
from ..operators.cleaning import top_variance_columns
from ..session import work_dir
from ..sources.loans import SPLITS, loans, read_split, train_schema
from ..sources.sinks import write_csv_and_jsonl

DATE_WORDS = re.compile(r"date|time|year|month|quarter", re.IGNORECASE)


def _top_variance(df: DataFrame, k: int) -> list[str]:
    return [r["column"] for r in top_variance_columns(df, k, sample=True).collect()]


def class_balance_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.class_balance(loans(spark, data_dir, columns=[]))


def class_balance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "class_balance")
    return write_csv_and_jsonl(class_balance_frame(spark, data_dir), out_dir, "class_balance")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [pr.missing_profile(read_split(spark, data_dir, s).drop("split"), s) for s in SPLITS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return pr.rank_missing(out)


def class_histograms(spark: SparkSession, data_dir: str, k: int = 20, bins: int = 50) -> DataFrame:
    valid = read_split(spark, data_dir, "valid")
    return pr.histograms(valid, _top_variance(valid, k), bins)


def ks_two_sample(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    valid = read_split(spark, data_dir, "valid")
    return pr.ks_two_sample(valid, _top_variance(valid, k))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = read_split(spark, data_dir, "valid")
    return pr.rank_correlations(pr.pearson_with(valid, numeric_columns(valid.schema), "target"))


def correlation_matrix(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    valid = read_split(spark, data_dir, "valid")
    top = target_correlation(spark, data_dir).where(F.col("rank") <= k).orderBy("rank").collect()
    return pr.correlation_pairs(valid, ["target"] + [r["feature"] for r in top])


def iqr_outliers(spark: SparkSession, data_dir: str, first: int = 30) -> DataFrame:
    train = read_split(spark, data_dir, "train")
    return pr.iqr_outliers(train, numeric_columns(train.schema)[:first])


def date_histograms(spark: SparkSession, data_dir: str, first: int = 4, bins: int = 30) -> DataFrame:
    valid = read_split(spark, data_dir, "valid")
    cols = [c for c in numeric_columns(valid.schema) if DATE_WORDS.search(c)][:first]
    return pr.histograms(valid, cols, bins, density=False)


def profile_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = train_schema(spark, data_dir)
    sizes = class_balance_frame(spark, data_dir).select(
        F.lit("split_rows").alias("section"), F.col("split").alias("item"), F.col("total").cast("double").alias("value"))
    counts = spark.createDataFrame(
        [("columns", "numeric", float(len(numeric_columns(schema)))),
         ("columns", "categorical", float(len(string_columns(schema))))], "section string, item string, value double")
    corr = (target_correlation(spark, data_dir).where(F.col("rank") <= 10)
            .select(F.lit("top_correlation").alias("section"), F.col("feature").alias("item"),
                    F.col("correlation").alias("value")))
    ks = ks_two_sample(spark, data_dir).agg(F.count_if("significant").cast("double").alias("significant"),
                                             F.count(F.lit(1)).cast("double").alias("tested"))
    ks = ks.select(F.inline(F.array(
        F.struct(F.lit("ks").alias("section"), F.lit("significant").alias("item"), F.col("significant").alias("value")),
        F.struct(F.lit("ks").alias("section"), F.lit("tested").alias("item"), F.col("tested").alias("value")))))
    return sizes.unionByName(counts).unionByName(corr).unionByName(ks)


def profile_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "profile_summary")
    return write_csv_and_jsonl(profile_summary_frame(spark, data_dir), out_dir, "profile_summary")


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every profile and write each as CSV and JSON Lines; returns ``table, rows, path``."""
    out_dir = out_dir or work_dir(spark, "eda_report")
    jobs = {
        "class_balance": class_balance_frame, "missing_profile": missing_profile,
        "class_histograms": class_histograms, "ks_two_sample": ks_two_sample,
        "target_correlation": target_correlation, "correlation_matrix": correlation_matrix,
        "iqr_outliers": iqr_outliers, "date_histograms": date_histograms,
        "profile_summary": profile_summary_frame,
    }
    rows = []
    for name, job in jobs.items():
        back = write_csv_and_jsonl(job(spark, data_dir), out_dir, name)
        rows.append((name, back.count(), f"{out_dir}/{name}.csv"))
    return spark.createDataFrame(rows, "table string, rows long, path string")
