"""Profiling aggregates: class balance, missing values, histograms, KS tests, correlations, outliers.

Each profile is one (or a few) wide aggregates over the table followed by a
reshape of the small result, so the cost is a scan with map-side combine
regardless of row count. Histograms bin with a broadcast table of per-column
ranges; KS statistics use the exact cumulative-count primitive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.columns import clean
from .ordering import cumulative_counts, exact_quantiles


def kolmogorov_q(t: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided KS survival ``Q(t) = 2 sum (-1)^(j-1) exp(-2 j^2 t^2)``, in [0, 1].

    For t < 1 the equivalent theta-function form converges faster and is used.
    """
    series = sum((F.lit(2.0 * (-1) ** (j - 1)) * F.exp(F.lit(-2.0 * j * j) * t * t) for j in range(1, terms + 1)),
                 F.lit(0.0))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / t * sum(
        (F.exp(F.lit(-((2 * j - 1) ** 2) * math.pi ** 2 / 8.0) / (t * t)) for j in range(1, 40)), F.lit(0.0))
    q = F.when(t <= 0, F.lit(1.0)).when(t < 1.0, small).otherwise(series)
    return F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))


def ks_from_cumulative(cum: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From cumulative counts with weights ``a`` and ``b``: ``n_a, n_b, statistic, p_value``."""
    fa = (F.col("below_a") + F.col("a")) / F.col("total_a")
    fb = (F.col("below_b") + F.col("b")) / F.col("total_b")
    agg = cum.groupBy(*keys).agg(F.first("total_a").alias("n_a"), F.first("total_b").alias("n_b"),
                                 F.max(F.abs(fa - fb)).alias("_d"))
    empty = (F.col("n_a") == 0) | (F.col("n_b") == 0)
    m = F.col("n_a") * F.col("n_b") / (F.col("n_a") + F.col("n_b"))
    return agg.select(*keys, "n_a", "n_b",
                      F.when(empty, F.lit(None).cast("double")).otherwise(F.col("_d")).alias("statistic"),
                      F.when(empty, F.lit(None).cast("double"))
                      .otherwise(kolmogorov_q(F.sqrt(m) * F.col("_d"))).alias("p_value"))


def long_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., column, value`` with NaN as NULL, NULL values dropped."""
    cells = [F.struct(F.lit(c).alias("column"), clean(c).alias("value")) for c in columns]
    return df.select(*keep, F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def ks_two_sample(df: DataFrame, columns: Sequence[str], label: str = "target") -> DataFrame:
    """``feature, ks_statistic, p_value, significant`` between label 0 and label 1 rows."""
    long = long_numeric(df.where(F.col(label).isin(0, 1)), columns, [label])
    cum = cumulative_counts(long, ["column"], "value", {
        "a": F.when(F.col(label) == 0, 1).otherwise(0), "b": F.when(F.col(label) == 1, 1).otherwise(0)})
    ks = ks_from_cumulative(cum, ["column"])
    return (ks.where(F.col("statistic").isNotNull())
            .select(F.col("column").alias("feature"), F.col("statistic").alias("ks_statistic"), "p_value",
                    (F.col("p_value") < 0.05).alias("significant")))


def class_balance(loans: DataFrame) -> DataFrame:
    has = F.col("split") != "test"
    agg = loans.groupBy("split").agg(F.count(F.lit(1)).alias("total"),
                                     F.count_if(F.col("target") == 0).alias("normals"),
                                     F.count_if(F.col("target") == 1).alias("anomalies"))
    return agg.select(
        "split", F.col("total").cast("long"),
        F.when(has, F.col("normals")).cast("long").alias("normals"),
        F.when(has, F.col("anomalies")).cast("long").alias("anomalies"),
        F.when(has, F.col("anomalies") / F.col("total")).alias("anomaly_rate"),
        F.when(has & (F.col("anomalies") > 0), F.col("normals") / F.col("anomalies")).alias("class_ratio"))


def missing_profile(table: DataFrame, split: str) -> DataFrame:
    """``split, column, missing_pct`` for the table's columns with any NULL or NaN."""
    def missing(f):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            return (c.isNull() | F.isnan(c)).cast("long")
        return c.isNull().cast("long")
    fields = [f for f in table.schema.fields if f.name != "split"]
    cells = [F.struct(F.lit(f.name).alias("column"), missing(f).alias("_m")) for f in fields]
    return (table.select(F.inline(F.array(*cells))).groupBy("column")
            .agg((100.0 * F.sum("_m") / F.count(F.lit(1))).alias("missing_pct"))
            .where(F.col("missing_pct") > 0)
            .select(F.lit(split).alias("split"), "column", "missing_pct"))


def rank_missing(profile: DataFrame) -> DataFrame:
    w = Window.partitionBy("split").orderBy(F.desc("missing_pct"), "column")
    return (profile.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("top20", F.col("rank") <= 20).withColumn("over_5", F.col("missing_pct") > 5))


def histograms(df: DataFrame, columns: Sequence[str], bins: int, label: str = "target",
               density: bool = True) -> DataFrame:
    """Equal-width bins per column and class over that class's own range (last bin closed)."""
    long = long_numeric(df.where(F.col(label).isin(0, 1)), columns, [label])
    stats = long.groupBy("column", label).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                              F.count(F.lit(1)).alias("_n"))
    same = F.col("_lo") == F.col("_hi")
    stats = stats.select("column", label, "_n",
                         F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                         F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1))
    counts = (long.join(F.broadcast(stats), ["column", label])
              .groupBy("column", label, b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = (grid.join(counts, ["column", label, "bin"], "left")
           .select("column", F.col(label).cast("int").alias(label), F.col("bin").cast("int"),
                   (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                   (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                   F.coalesce("count", F.lit(0)).cast("long").alias("count"), "_n", "w"))
    if density:
        out = out.withColumn("density", F.col("count") / (F.col("_n") * F.col("w")))
    return out.drop("_n", "w")


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are present; NULL below 2 rows or for a constant side."""
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a), F.when(both, b)
    r = F.try_divide(F.covar_samp(xa, xb), F.sqrt(F.var_samp(xa) * F.var_samp(xb)))
    return F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)


def pearson_with(df: DataFrame, columns: Sequence[str], other: str) -> DataFrame:
    """``feature, correlation`` of each column with ``other`` (long form: one small aggregate per column)."""
    cells = [F.struct(F.lit(c).alias("feature"), clean(c).alias("x")) for c in columns]
    long = df.select(F.col(other).cast("double").alias("_y"), F.inline(F.array(*cells)))
    got = long.groupBy("feature").agg(pearson(F.col("x"), F.col("_y")).alias("correlation"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(got, "feature", "left")


def rank_correlations(corr: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("abs_correlation").desc_nulls_last(), "feature")
    return (corr.withColumn("abs_correlation", F.abs("correlation"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs with pairwise-complete Pearson r (1 on the diagonal of a non-constant column)."""
    idx = {c: i for i, c in enumerate(columns)}
    pairs = [(a, b) for a in columns for b in columns if idx[a] <= idx[b]]
    cells = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), clean(a).alias("x"), clean(b).alias("y"))
             for a, b in pairs]
    got = (df.select(F.inline(F.array(*cells))).groupBy("a", "b")
           .agg(pearson(F.col("x"), F.col("y")).alias("r")))
    rows = [(a, b, *sorted((a, b), key=idx.get)) for a in columns for b in columns]
    grid = df.sparkSession.createDataFrame(rows, "col_a string, col_b string, a string, b string")
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r"))
    return grid.join(F.broadcast(got), ["a", "b"], "left").select("col_a", "col_b", r.alias("r"))


def iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = long_numeric(df, columns)
    q = (exact_quantiles(long, ["column"], "value", [0.25, 0.75])
         .groupBy("column").pivot("q", [0.25, 0.75]).agg(F.first("quantile")).toDF("column", "q1", "q3"))
    iqr = F.col("q3") - F.col("q1")
    out = (long.join(F.broadcast(q), "column")
           .groupBy("column", "q1", "q3")
           .agg((100.0 * F.count_if((F.col("value") < F.col("q1") - 1.5 * iqr)
                                    | (F.col("value") > F.col("q3") + 1.5 * iqr)) / F.count(F.lit(1))).alias("outlier_pct"))
           .where(F.col("outlier_pct") > 0))
    w = Window.orderBy(F.desc("outlier_pct"), "column")
    return (out.withColumn("rank", F.row_number().over(w).cast("int"))
            .select(F.col("column").alias("feature"), "q1", "q3", "outlier_pct", "rank",
                    (F.col("rank") <= 20).alias("top20")))
