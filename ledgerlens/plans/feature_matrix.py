"""The full feature builder: cleaned static fields, ratios, codes, series statistics, shortfall.

Fitted on train only: which sentinel flags exist, the category vocabularies,
the imputation medians and the robust scaling. The raw feature table is
materialised once; the fitted state is schema-sized and applied as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.panel import static_numeric_columns, string_columns
from ..operators import amortization as am
from ..operators import cleaning as cl
from ..operators import panel as pn
from ..operators.scaling import ScalingState
from ..session import materialize
from ..sources.loans import loans, train_schema


@dataclass
class FeatureSet:
    """Scaled features of every loan and the names and blocks of their columns."""

    table: DataFrame          # id, split, target, features array<double>
    names: list[str]
    blocks: dict[str, list[int]]


def with_codes(df: DataFrame, vocabulary: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_code`` for each categorical column, looked up by joins.

    Values that the vocabulary lacks get the code of UNKNOWN, and so do missing
    ones where train had none. Spark broadcasts a column's vocabulary only if it is small.
    """
    unknown = {r["column"]: r["code"] for r in vocabulary.where(F.col("token") == cl.UNKNOWN).collect()}
    for c in columns:
        codes = vocabulary.where(F.col("column") == c).select(F.col("token").alias("_token"), F.col("code").cast("double").alias("_code"))
        token = F.coalesce(cl.categorical_clean(c), F.lit(cl.MISSING))
        df = (df.join(codes, token == F.col("_token"), "left")
              .withColumn(f"{c}_code", F.coalesce("_code", F.lit(float(unknown[c])))).drop("_token", "_code"))
    return df


def raw_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Materialised unscaled features ``id, split, target, <feature>...`` and their blocks."""
    schema = train_schema(spark, data_dir)
    base = loans(spark, data_dir)
    train = base.where(F.col("split") == "train")
    num = static_numeric_columns(schema)
    cats = string_columns(schema)
    flag_num = [c for c in cl.NUMERIC_SENTINELS if c in num]
    flag_cat = [c for c in cl.CATEGORICAL_SENTINEL_COLUMNS if c in cats]
    seen = train.agg(*[F.max(cl.numeric_sentinel_flag(c)).alias(f"{c}_missing") for c in flag_num],
                     *[F.max(cl.categorical_sentinel_flag(c)).alias(f"{c}_missing") for c in flag_cat]).first()
    flags = [k for k, v in seen.asDict().items() if v == 1]
    base = with_codes(base, materialize(cl.fit_vocabulary(train, cats)), cats)
    keep = ["id", "split", "target"]
    static = {c: cl.numeric_clean(c) for c in num}
    static.update({f: (cl.numeric_sentinel_flag(f[:-8]) if f[:-8] in flag_num else cl.categorical_sentinel_flag(f[:-8]))
                   .cast("double") for f in flags})
    static.update(cl.risk_ratio_columns(base))
    static.update({f"{c}_code": F.col(f"{c}_code") for c in cats})
    filled, names = pn.with_filled_panel(base, keep + [c for c in base.columns if c not in keep])
    temporal = pn.window_stat_columns(names)
    stage = filled.select(*keep, *[c.alias(n) for n, c in static.items()], *[c.alias(n) for n, c in temporal.items()],
                          *[c for c in base.columns if c not in keep and c not in static])
    # The static and series columns are written once before the shortfall pass: planned
    # together, the two wide projections collapse into one expression tree that is slow
    # to optimise and too large for whole-stage codegen.
    with_amort = am.with_shortfall(materialize(stage), keep + list(static) + list(temporal))
    blocks = {"static": list(static), "temporal": list(temporal), "amort": list(am.SHORTFALL_COLUMNS)
              + ["amort_mask_not_applicable"]}
    return materialize(with_amort), blocks


def feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    raw, blocks = raw_features(spark, data_dir)
    names = [c for b in ("static", "temporal", "amort") for c in blocks[b]]
    state = ScalingState.fit(raw.where(F.col("split") == "train"), names, sentinels={})
    table = materialize(raw.select("id", "split", "target", state.vector("robust").alias("features")))
    pos = {n: i for i, n in enumerate(names)}
    return FeatureSet(table, names, {b: [pos[c] for c in cols] for b, cols in blocks.items()})


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, split, target, features``: about 150 robust-scaled features per loan."""
    return feature_set(spark, data_dir).table


def principal_axes(df: DataFrame, vec: str, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, variances (largest first) and axes (columns) of an array column's principal components.

    Each partition reduces its centred rows to a d x d triangle by QR steps, and Spark
    merges the triangles in groups, so only the last one reaches the driver. Without a
    Gram matrix, columns of very different scales keep their precision.
    """
    sums = df.select(F.posexplode(vec).alias("k", "x")).groupBy("k").agg(F.avg("x").alias("m"), F.count("*").alias("n")).collect()
    mu, n = np.zeros(d), max((r["n"] for r in sums), default=0)
    for r in sums:
        mu[r["k"]] = r["m"]

    def triangle(blocks):
        done = np.zeros((0, d))
        for block in blocks:
            done = np.linalg.qr(np.vstack((done, block)), mode="r")
        return done

    def partial(batches):
        import pandas as pd
        done = triangle(np.stack(p[vec].to_numpy()).astype(float) - mu for p in batches if len(p))
        yield pd.DataFrame({"r": [done.ravel().tolist()]})

    def merge(pdf):
        import pandas as pd
        return pd.DataFrame({"r": [triangle(np.array(r, dtype=float).reshape(-1, d) for r in pdf["r"]).ravel().tolist()]})

    parts = materialize(df.select(vec).mapInPandas(partial, "r array<double>"))
    while (count := parts.count()) > 1:
        groups = -(-count // 16)
        parts = materialize(parts.withColumn("g", F.pmod(F.xxhash64("r"), F.lit(groups))).groupBy("g").applyInPandas(merge, "r array<double>"))
    rows = parts.collect()
    last = np.array(rows[0]["r"], dtype=float).reshape(-1, d) if rows else np.zeros((0, d))
    _, scale, axes = np.linalg.svd(np.vstack((last, np.zeros((max(d - len(last), 0), d)))))
    return mu, scale**2 / max(n - 1, 1), axes.T


def embed(fs: FeatureSet, components: int = 80) -> tuple[DataFrame, dict]:
    """Centre on the train mean and project onto the top train principal components."""
    d = len(fs.names)
    train = fs.table.where(F.col("split") == "train")
    mu, vals, vecs = principal_axes(train, "features", d)
    c = min(components, d)
    basis = vecs[:, :c]

    def project(x):
        return (x - mu) @ basis
    schema = "id long, split string, target int, v array<double>"

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            res = pdf[["id", "split", "target"]].copy()
            res["v"] = list(project(x))
            yield res
    emb = materialize(fs.table.mapInPandas(run, schema))
    return emb, {"mean": mu, "basis": basis, "explained": vals[:c]}
