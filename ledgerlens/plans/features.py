"""Feature jobs over the three loan splits: panel views, shortfall, cleaning and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.panel import panel_columns, static_numeric_columns, string_columns
from ..operators import amortization as am
from ..operators import cleaning as cl
from ..operators import panel as pn
from ..operators.scaling import STATIC_VECTOR_COLUMNS, STATIC_VECTOR_SENTINELS, ScalingState
from ..session import materialize
from ..sources.loans import loans, read_split, train_schema


def panel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.panel_long(loans(spark, data_dir))


def panel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.panel_fill(loans(spark, data_dir))


def window_trend_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.window_trend_vol(loans(spark, data_dir))


def window_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.window_pct_change(loans(spark, data_dir))


def global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.global_trend(loans(spark, data_dir))


def scheduled_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    return am.scheduled_principal(loans(spark, data_dir))


def amort_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return am.amort_shortfall(loans(spark, data_dir))


def shortfall_without_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortfall from monthly balances alone, on the schedule of each loan's original rate and term."""
    df = loans(spark, data_dir)
    other = [c for measure, cols in panel_columns(df.schema).items() if measure != am.IB_UPB for _, c in cols]
    return am.amort_shortfall(df.drop(*other))


def amort_shortfall_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return am.amort_shortfall_current(loans(spark, data_dir))


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return am.balance_features(loans(spark, data_dir))


def payment_irregularity(spark: SparkSession, data_dir: str, log: bool = True) -> DataFrame:
    return am.payment_irregularity(loans(spark, data_dir), log=log)


def sentinel_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.sentinel_numeric(loans(spark, data_dir))


def sentinel_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.sentinel_categorical(loans(spark, data_dir))


def risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.risk_ratios(loans(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = string_columns(train_schema(spark, data_dir))
    vocab = cl.fit_vocabulary(read_split(spark, data_dir, "train"), cols)
    return cl.label_encode(loans(spark, data_dir), vocab, cols)


def static_scaling_state(spark: SparkSession, data_dir: str) -> ScalingState:
    """Fitted imputation and scaling state of the static numeric columns (train only)."""
    cols = static_numeric_columns(train_schema(spark, data_dir))
    return ScalingState.fit(read_split(spark, data_dir, "train"), cols)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_scaling_state(spark, data_dir).long_imputed(loans(spark, data_dir))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_scaling_state(spark, data_dir).long_scaled(loans(spark, data_dir), "robust")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_scaling_state(spark, data_dir).long_scaled(loans(spark, data_dir), "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_scaling_state(spark, data_dir).long_scaled(loans(spark, data_dir), "minmax")


def fit_scaling_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted state, saved below the checkpoint root and read back.

    The returned frame is the reloaded copy. Raises if it scales any valid or
    test loan differently from the state in memory.
    """
    from ..session import work_dir
    state = static_scaling_state(spark, data_dir)
    path = work_dir(spark, "scaling_state")
    state.save(spark, path)
    check_same_scaling(loans(spark, data_dir, ("valid", "test")), state, ScalingState.load(spark, path))
    return spark.read.parquet(path)


def check_same_scaling(df: DataFrame, state: ScalingState, other: ScalingState) -> None:
    if not df.where(~state.vector().eqNullSafe(other.vector())).isEmpty():
        raise ValueError("the reloaded state scales loans differently")


def static_vector_state(spark: SparkSession, data_dir: str) -> ScalingState:
    return ScalingState.fit(read_split(spark, data_dir, "train"), STATIC_VECTOR_COLUMNS,
                            STATIC_VECTOR_SENTINELS)


def static_vectors(spark: SparkSession, data_dir: str, splits=("train", "valid", "test")) -> DataFrame:
    """``id, split, v``: the robust-scaled four-field credit vector."""
    state = static_vector_state(spark, data_dir)
    return loans(spark, data_dir, splits).select("id", "split", state.vector("robust").alias("v"))


def static_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_vectors(spark, data_dir)


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.align_schema(read_split(spark, data_dir, "test"), train_schema(spark, data_dir))


def numeric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.numeric_matrix(loans(spark, data_dir), train_schema(spark, data_dir))


def train_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return cl.train_sample(read_split(spark, data_dir, "train"), n, seed)


def top_variance_columns(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return cl.top_variance_columns(read_split(spark, data_dir, "train"), k)


# ---- the anchor detector --------------------------------------------------------------------

def shortfall_table(spark: SparkSession, data_dir: str, splits=("train", "valid", "test")) -> DataFrame:
    """``id, split, target`` and the four shortfall signals, materialised once.

    The wide month-by-month projection runs in a single scan; fits, joins and
    metrics downstream read the narrow checkpointed table.
    """
    table = am.with_shortfall(loans(spark, data_dir, splits), ("id", "split", "target"))
    return materialize(table)


def shortfall_state(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> ScalingState:
    """Median fill and robust scaling of the three shortfall signals, from train."""
    if table is None:
        table = shortfall_table(spark, data_dir, ("train",))
    return ScalingState.fit(table.where(F.col("split") == "train"), am.SHORTFALL_COLUMNS, sentinels={})


AMORT_WEIGHTS = (0.6, 0.25, 0.15)


def amort_score_column(state: ScalingState, weights=AMORT_WEIGHTS):
    return sum((F.lit(w) * state.scaled(c) for w, c in zip(weights, am.SHORTFALL_COLUMNS)), F.lit(0.0))


def amort_scores(spark: SparkSession, data_dir: str, splits=("train", "valid", "test")) -> DataFrame:
    """``id, split, target, amort_score`` for the chosen splits (scaling fitted on train)."""
    table = shortfall_table(spark, data_dir, tuple(dict.fromkeys(("train",) + tuple(splits))))
    state = shortfall_state(spark, data_dir, table)
    scored = table.where(F.col("split").isin(*splits))
    return scored.select("id", "split", "target", amort_score_column(state).alias("amort_score"))


def amort_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return amort_scores(spark, data_dir).select("id", "split", "amort_score")


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each static numeric column on train from a quantile sketch.

    One aggregate with map-side sketches; the rank error is at most n/accuracy.
    """
    from ..operators.scaling import long_values
    cols = static_numeric_columns(train_schema(spark, data_dir))
    long = long_values(read_split(spark, data_dir, "train"), cols).where(F.col("value").isNotNull())
    probs = [0.25, 0.5, 0.75]
    q = long.groupBy("column").agg(F.percentile_approx("value", probs, accuracy).alias("v"))
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(q, "column", "left")
            .select("column", F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                                                     F.coalesce("v", F.array_repeat(F.lit(None).cast("double"), 3))
                                                     .alias("value")))))
