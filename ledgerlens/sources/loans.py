"""Loan tables: one wide row per loan, static fields plus ``m<m>_<measure>`` panel columns.

The three splits are separate tables. ``loans`` unions them under a ``split``
column, keeping each loan once: the test table may hold exact copies of a row,
and copies share their id, so de-duplicating on the key is enough (it shuffles
the key alone rather than the whole row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLITS = ("train", "valid", "test")
TABLE_OF_SPLIT = {"train": "loans_train", "valid": "loans_valid", "test": "loans_test"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_split(spark: SparkSession, data_dir: str, split: str, distinct: bool = True) -> DataFrame:
    """One split's rows with a ``split`` column; copies of a loan kept once."""
    df = read_table(spark, data_dir, TABLE_OF_SPLIT[split])
    if distinct and split == "test":
        df = df.dropDuplicates(["id"])
    return df.withColumn("split", F.lit(split))


def loans(spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS,
          columns: Sequence[str] | None = None) -> DataFrame:
    """Union of the splits, each loan once, with ``split`` and a nullable ``target``.

    ``columns`` prunes the wide table before the union so only needed columns
    are scanned; ``id``, ``split`` and ``target`` are always kept.
    """
    parts = []
    for s in splits:
        df = read_split(spark, data_dir, s)
        if "target" not in df.columns:
            df = df.withColumn("target", F.lit(None).cast("int"))
        if columns is not None:
            keep = ["id", "split", "target"] + [c for c in columns if c not in ("id", "split", "target")]
            df = df.select(*[c if c in df.columns else F.lit(None).alias(c) for c in keep])
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def train_schema(spark: SparkSession, data_dir: str):
    """Schema of the train table: the column roles are fixed from it."""
    return read_table(spark, data_dir, "loans_train").schema


def detector_scores(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Score feed; rows sharing a loan_id are copies, so keying on it de-duplicates."""
    df = read_table(spark, data_dir, "detector_scores")
    return df.dropDuplicates(["loan_id"]) if distinct else df


def baseline_runs(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Earlier detector comparison (small, fixed-size table)."""
    df = read_table(spark, data_dir, "baseline_runs")
    return df.dropDuplicates(["config", "model"]) if distinct else df


DETECTORS = ("amort", "cohort_lof", "rp_lof", "ocsvm", "rfod_temporal", "rfod_temporal_topq")
