"""Cleaning: sentinel codes, derived risk ratios, encodings, imputation, schema alignment.

Codes that mean "not available" (9999, 999, '9', '99') become NULL with a
flag column; fitted state (vocabularies, medians) comes from train only and
is applied to every split with row-local expressions or small joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from ..functions.columns import null_double, clean, trimmed
from ..functions.panel import is_panel, numeric_columns, static_numeric_columns, string_columns

# Numeric "not available" codes of the static loan fields.
NUMERIC_SENTINELS = {"credit_score": 9999.0, "original_dti": 999.0, "original_ltv": 999.0, "mi_pct": 999.0}
# Categorical fields whose trimmed value '9' or '99' means "not available".
CATEGORICAL_SENTINEL_COLUMNS = ("first_time_homebuyer_flag", "occupancy_status", "loan_purpose",
                                "channel", "property_type", "program_indicator")
CATEGORICAL_CODES = ("9", "99")
MISSING, UNKNOWN = "MISSING", "UNKNOWN"


def numeric_clean(name: str, sentinels=NUMERIC_SENTINELS) -> Column:
    """Value as double with NaN and the column's sentinel turned into NULL."""
    c = clean(name)
    if name in sentinels:
        return F.when(c == F.lit(sentinels[name]), null_double()).otherwise(c)
    return c


def numeric_sentinel_flag(name: str, sentinels=NUMERIC_SENTINELS) -> Column:
    """1 where the raw value equals the sentinel; an existing NULL gets 0."""
    return F.when(F.col(name).cast("double").eqNullSafe(F.lit(sentinels[name])), 1).otherwise(0)


def sentinel_numeric(df: DataFrame, sentinels=NUMERIC_SENTINELS) -> DataFrame:
    cols = [c for c in sentinels if c in df.columns]
    return df.select("id", "split", *[numeric_clean(c, sentinels).alias(c) for c in cols],
                     *[numeric_sentinel_flag(c, sentinels).alias(f"{c}_missing") for c in cols])


def categorical_clean(name: str) -> Column:
    c = F.col(name)
    if name in CATEGORICAL_SENTINEL_COLUMNS:
        return F.when(trimmed(c).isin(*CATEGORICAL_CODES), F.lit(None).cast("string")).otherwise(c)
    return c


def categorical_sentinel_flag(name: str) -> Column:
    return F.when(trimmed(F.col(name)).isin(*CATEGORICAL_CODES), 1).otherwise(0)


def sentinel_categorical(df: DataFrame) -> DataFrame:
    cols = [c for c in CATEGORICAL_SENTINEL_COLUMNS if c in df.columns]
    return df.select("id", "split", *[categorical_clean(c).alias(c) for c in cols],
                     *[categorical_sentinel_flag(c).alias(f"{c}_missing") for c in cols])


def risk_ratio_columns(df: DataFrame) -> dict[str, Column]:
    """Five static ratios after sentinel removal; a ratio whose inputs are absent is skipped."""
    have = set(df.columns)
    out = {}
    ltv = numeric_clean("original_ltv") if "original_ltv" in have else None
    if ltv is not None:
        lden = F.abs(ltv) + 1
        if "credit_score" in have:
            out["feat_credit_ltv_ratio"] = numeric_clean("credit_score") / lden
        if "original_dti" in have:
            out["feat_dti_ltv_ratio"] = numeric_clean("original_dti") / lden
        if "original_upb" in have:
            out["feat_upb_ltv_ratio"] = numeric_clean("original_upb") / lden
    if {"original_upb", "original_interest_rate"} <= have:
        out["feat_payment_burden"] = numeric_clean("original_upb") * numeric_clean("original_interest_rate") / 1200.0
    if {"original_interest_rate", "original_loan_term"} <= have:
        out["feat_rate_to_term"] = numeric_clean("original_interest_rate") / (F.abs(numeric_clean("original_loan_term")) + 1)
    return out


def risk_ratios(df: DataFrame) -> DataFrame:
    cols = risk_ratio_columns(df)
    return df.select("id", "split", *[c.alias(n) for n, c in cols.items()])


# ---- label encoding -------------------------------------------------------------------------

def _long_strings(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column"), categorical_clean(c).cast("string").alias("value"),
                      F.col(c).cast("string").alias("raw")) for c in columns]
    return df.select(*keep, F.inline(F.array(*cells)))


def fit_vocabulary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, token, code``: distinct train values, 'UNKNOWN', and 'MISSING' if train has a NULL.

    Codes are positions in binary string order. The vocabulary is per column,
    so the window below sorts one column's vocabulary, not loan rows.
    """
    long = _long_strings(train, columns, [])
    seen = long.select("column", F.coalesce("value", F.lit(MISSING)).alias("token")).distinct()
    unknown = train.sparkSession.createDataFrame([(c, UNKNOWN) for c in columns], "column string, token string")
    vocab = seen.unionByName(unknown).distinct()
    w = Window.partitionBy("column").orderBy("token")
    return vocab.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def label_encode(df: DataFrame, vocab: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id, split, column, value, code`` for every loan and categorical column."""
    long = _long_strings(df, columns, ["id", "split"])
    has_missing = vocab.where(F.col("token") == MISSING).select("column", F.lit(True).alias("_hm"))
    unknown = vocab.where(F.col("token") == UNKNOWN).select("column", F.col("code").alias("_unk"))
    keyed = (long.join(F.broadcast(has_missing), "column", "left")
             .withColumn("token", F.when(F.col("value").isNull(),
                                         F.when(F.col("_hm"), F.lit(MISSING)).otherwise(F.lit(UNKNOWN)))
                         .otherwise(F.col("value"))))
    return (keyed.join(vocab.select("column", "token", F.col("code").alias("_code")), ["column", "token"], "left")
            .join(F.broadcast(unknown), "column", "left")
            .select("id", "split", "column", F.col("raw").alias("value"),
                    F.coalesce("_code", "_unk").cast("int").alias("code")))


# ---- schema helpers ------------------------------------------------------------------------

def align_schema(df: DataFrame, train_schema: StructType) -> DataFrame:
    """Long ``id, column, num_value, str_value`` over train's static columns except the label.

    Columns missing from ``df`` become 0 (numeric) or 'UNKNOWN' (string); extra columns are dropped.
    """
    have = set(df.columns)
    cells = []
    for f in train_schema.fields:
        if is_panel(f.name) or f.name == "target":
            continue
        numeric = isinstance(f.dataType, NumericType)
        if f.name in have:
            num = F.col(f.name).cast("double") if numeric else null_double()
            txt = F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")
        else:
            num = F.lit(0.0) if numeric else null_double()
            txt = F.lit(None).cast("string") if numeric else F.lit(UNKNOWN)
        cells.append(F.struct(F.lit(f.name).alias("column"), num.alias("num_value"), txt.alias("str_value")))
    return df.select("id", F.inline(F.array(*cells)))


def numeric_matrix(df: DataFrame, train_schema: StructType) -> DataFrame:
    """``id, split, features``: all numeric columns but key and label, NULL/NaN as 0, sentinels kept."""
    cols = numeric_columns(train_schema)
    have = set(df.columns)
    vals = [F.coalesce(clean(c), F.lit(0.0)) if c in have else F.lit(0.0) for c in cols]
    return df.select("id", "split", F.array(*vals).alias("features"))


def train_sample(train: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` distinct ids drawn without replacement, repeatable for a seed.

    Each id's rank is a seeded hash, so the draw is uniform and needs no
    driver-side list; the top-n selection keeps at most n rows per task.
    """
    key = F.xxhash64(F.col("id"), F.lit(seed))
    return train.select("id").distinct().orderBy(key, "id").limit(n)


def top_variance_columns(train: DataFrame, k: int = 20, sample: bool = False,
                         columns: Sequence[str] | None = None) -> DataFrame:
    """``column, variance, rank`` for the k numeric columns of largest variance (NULL/NaN skipped)."""
    cols = list(columns) if columns is not None else numeric_columns(train.schema)
    fn = F.var_samp if sample else F.var_pop
    cells = [F.struct(F.lit(c).alias("column"), clean(c).alias("x")) for c in cols]
    long = (train.select(F.inline(F.array(*cells))).groupBy("column")
            .agg(fn("x").alias("variance")))
    w = Window.orderBy(F.desc("variance"), "column")
    return (long.where(F.col("variance").isNotNull() & ~F.isnan("variance"))
            .orderBy(F.desc("variance"), "column").limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int")))


def categorical_columns(train_schema: StructType) -> list[str]:
    return string_columns(train_schema)


def static_numeric(train_schema: StructType) -> list[str]:
    return static_numeric_columns(train_schema)
