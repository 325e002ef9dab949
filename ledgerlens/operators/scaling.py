"""Train-only scaling state and its application (robust, standard, min-max).

``fit_scaling_state`` computes, per column and from train rows only: the
imputation value (exact median of the cleaned values, 0 if none) and, over the
imputed column, median, interpolated quartiles, mean, population deviation,
min and max. All of it comes from distributed aggregates; the state itself has
one row per column, so it is collected once and applied as literals, which
keeps the scoring projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .cleaning import NUMERIC_SENTINELS, numeric_clean
from .ordering import exact_quantiles

STATE_COLUMNS = ("column", "fill", "median", "q1", "q3", "iqr", "mean", "sd", "min", "max", "missing_share")
STATIC_VECTOR_COLUMNS = ("credit_score", "original_dti", "original_ltv", "original_interest_rate")
# In the credit vector every field but the score uses 999 as "not available".
STATIC_VECTOR_SENTINELS = {"credit_score": 9999.0, "original_dti": 999.0, "original_ltv": 999.0,
                           "original_interest_rate": 999.0}


def long_values(df: DataFrame, columns: Sequence[str], sentinels: Mapping[str, float] = NUMERIC_SENTINELS,
                keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., column, value`` with sentinels and NaN as NULL."""
    cells = [F.struct(F.lit(c).alias("column"), numeric_clean(c, sentinels).alias("value")) for c in columns]
    return df.select(*keep, F.inline(F.array(*cells)))


def fit_scaling_state(train: DataFrame, columns: Sequence[str],
                      sentinels: Mapping[str, float] = NUMERIC_SENTINELS) -> DataFrame:
    """One row per column with the fields of ``STATE_COLUMNS``."""
    spark = train.sparkSession
    long = long_values(train, columns, sentinels)
    fills = exact_quantiles(long, ["column"], "value", [0.5], "fill").drop("q")
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    fills = cols.join(fills, "column", "left").withColumn("fill", F.coalesce("fill", F.lit(0.0)))
    filled = (long.join(F.broadcast(fills.select("column", "fill")), "column")
              .select("column", F.col("value").isNull().alias("_was_null"),
                      F.coalesce("value", "fill").alias("value")))
    quart = (exact_quantiles(filled, ["column"], "value", [0.25, 0.5, 0.75])
             .groupBy("column").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile")))
    quart = quart.toDF("column", "q1", "median", "q3")
    moments = filled.groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("_sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg(F.col("_was_null").cast("double")).alias("missing_share"))
    iqr = F.col("q3") - F.col("q1")
    return (fills.join(quart, "column", "left").join(moments, "column", "left")
            .select("column", "fill", "median", "q1", "q3",
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"), "mean",
                    F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("sd"),
                    "min", "max", "missing_share", "_pos")
            .orderBy("_pos").drop("_pos"))


@dataclass
class ScalingState:
    """Collected per-column state (schema-sized); applies scalers as literal expressions."""

    rows: dict
    sentinels: Mapping[str, float]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str],
            sentinels: Mapping[str, float] = NUMERIC_SENTINELS) -> "ScalingState":
        """Fit on ``train`` (persisted for the few aggregate passes, then released)."""
        train = train.select(*columns).persist()
        try:
            return cls.from_frame(fit_scaling_state(train, columns, sentinels), sentinels)
        finally:
            train.unpersist()

    @classmethod
    def from_frame(cls, state: DataFrame, sentinels: Mapping[str, float] = NUMERIC_SENTINELS) -> "ScalingState":
        rows = {r["column"]: r.asDict() for r in state.collect()}
        return cls(rows, dict(sentinels))

    @classmethod
    def load(cls, spark: SparkSession, path: str,
             sentinels: Mapping[str, float] = NUMERIC_SENTINELS) -> "ScalingState":
        return cls.from_frame(spark.read.parquet(path), sentinels)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        data = [tuple(self.rows[c][k] for k in STATE_COLUMNS) for c in self.columns]
        schema = "column string, " + ", ".join(f"{k} double" for k in STATE_COLUMNS[1:])
        return spark.createDataFrame(data, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @property
    def columns(self) -> list[str]:
        return list(self.rows)

    def imputed(self, c: str) -> Column:
        return F.coalesce(numeric_clean(c, self.sentinels), F.lit(float(self.rows[c]["fill"])))

    def scaled(self, c: str, method: str = "robust") -> Column:
        s = self.rows[c]
        x = self.imputed(c)
        if method == "robust":
            return (x - F.lit(float(s["median"]))) / F.lit(float(s["iqr"]))
        if method == "standard":
            return (x - F.lit(float(s["mean"]))) / F.lit(float(s["sd"]))
        if method == "minmax":
            rng = float(s["max"]) - float(s["min"])
            return (x - F.lit(float(s["min"]))) / F.lit(rng if rng != 0 else 1.0)
        raise ValueError(f"unknown scaling method {method!r}")

    def vector(self, method: str = "robust") -> Column:
        return F.array(*[self.scaled(c, method) for c in self.columns])

    def long_scaled(self, df: DataFrame, method: str = "robust") -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column"), self.scaled(c, method).alias("scaled")) for c in self.columns]
        return df.select("id", "split", F.inline(F.array(*cells)))

    def long_imputed(self, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column"), self.imputed(c).alias("value"),
                          numeric_clean(c, self.sentinels).isNull().alias("imputed")) for c in self.columns]
        return df.select("id", "split", F.inline(F.array(*cells)))
