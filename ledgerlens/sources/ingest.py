"""Ingest the three loan splits into one loan table partitioned by split.

Rows are checked against the declared schema, NaN becomes NULL, exact copies
collapse to one row with a ``copies`` count, and an id that appears with
different values or in two splits is sent to a quarantine with a reason.
The loan table is written partitioned by split and read back to verify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from .loans import SPLITS, TABLE_OF_SPLIT, table_path


def check_schema(df: DataFrame, declared: StructType, split: str) -> None:
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name == "target" and split == "test":
            continue
        if f.name not in have:
            raise ValueError(f"{split}: missing column {f.name}")
        if have[f.name] != f.dataType:
            raise ValueError(f"{split}: column {f.name} is {have[f.name]}, declared {f.dataType}")
    bad = [n for n in have if not (n[:1].isalpha() and n == n.lower())]
    if bad:
        raise ValueError(f"{split}: column names must be lower case and start with a letter: {bad}")


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
                       for f in df.schema.fields])


def ingest_loans(spark: SparkSession, data_dir: str, out_dir: str, declared: StructType | None = None) -> DataFrame:
    """Write ``out_dir/loans`` (partitioned by split) and ``out_dir/quarantine``; returns
    ``id, split, target, copies`` of the loans written."""
    declared = declared or spark.read.parquet(table_path(data_dir, TABLE_OF_SPLIT["train"])).schema
    parts = []
    for s in SPLITS:
        # No schema is given to the reader: the check must see the one that the file was stored with.
        df = spark.read.parquet(table_path(data_dir, TABLE_OF_SPLIT[s]))
        check_schema(df, declared, s)
        df = _nan_to_null(df)
        if "target" not in df.columns:
            df = df.withColumn("target", F.lit(None).cast("int"))
        parts.append(df.select(*[f.name for f in declared.fields]).withColumn("split", F.lit(s)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    cols = rows.columns
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = Window.partitionBy("id")
    flagged = (distinct.withColumn("_variants", F.count(F.lit(1)).over(per_id))
               .withColumn("_splits", F.size(F.collect_set("split").over(per_id))))
    flagged = flagged.persist()
    try:
        good = flagged.where(F.col("_variants") == 1).drop("_variants", "_splits")
        bad = (flagged.where(F.col("_variants") > 1)
               .withColumn("reason", F.when(F.col("_splits") > 1, F.lit("id in several splits"))
                           .otherwise(F.lit("id repeated with other values")))
               .drop("_variants", "_splits"))
        good.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/loans")
        bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        back = spark.read.parquet(f"{out_dir}/loans")
        expected, got = good.count(), back.count()
        if expected != got:
            raise RuntimeError(f"loan table read back {got} rows, expected {expected}")
        return back.select("id", "split", "target", "copies")
    finally:
        flagged.unpersist()
