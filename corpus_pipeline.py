"""Documents to packed training sequences, one operator per stage.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns a table. ``run`` writes each result to the shared
folder and hands it on, so that a lost executor costs one stage at most. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontamination import remove_contaminated
from ledgerlens.llm.lines import LineIndex
from ledgerlens.llm.near_duplicates import keep_one_of_each
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import fit_quality, keep_quality
from ledgerlens.llm.shared import stage


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    labelled = spark.read.parquet(f"{data_dir}/documents.parquet")
    return keep_quality(docs, fit_quality(labelled, spark.read.parquet(f"{data_dir}/labels.parquet")))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long lines that many of them repeat."""
    return LineIndex(spark).add(docs).publish().clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("repeated lines", repeated_lines), ("near duplicates", near_duplicates), ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
